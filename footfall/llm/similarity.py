"""Groups of near copies: a Jaccard join on word shingles with adaptive prefixes.

Each text is the set of its word shingles.  In one order of all shingles, rare
ones first, two similar sets must share a shingle among the first few of each
(the prefix).  Where a prefix holds common shingles and so would bring many
candidates, it is lengthened, and correspondingly more shared shingles are
asked for before two sets are compared.

Equal sets are one class and are compared once.  Candidates meet in the group
of the first document that holds the shared shingle, where links are checked
exactly.  A group returns how many links each member has and only those links
that join two so far separate documents, so its output grows with its members,
not with their pairs.  Two documents may meet in several groups; the first of
these counts their link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm import blocks, keys
from footfall.operators.graph import connected_components
from footfall.operators.sizing import broadcast_if_small

WIDTH, PERCENT = 5, 80

# Shingles in one of so many classes come first in the order; only theirs are counted.
CLASSES = 3
# Candidates a prefix may bring before it is lengthened, and its longest extension.
CHEAP, LONGEST = 64, 4
# Members of a group that are compared with each other in one task.
TILE = 2000

BUCKET_KEYS = 1 << 21


def sets_of(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle keys of each text."""
    shingles, counts = keys.shingle_keys(*keys.word_keys(texts), width)
    ends = np.cumsum(counts)
    return [np.unique(shingles[a:b]) for a, b in zip(ends - counts, ends)]


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = sets_of(keys.as_bytes(batch.column("text")), width)
            first = [int(s.sum(dtype=np.uint64)) for s in sets]
            second = [int(keys.mixed(s).sum(dtype=np.uint64)) for s in sets]
            yield pa.record_batch({
                "row": batch.column("row"), "block": batch.column("block"), "doc_id": batch.column("doc_id"),
                "n": pa.array([len(s) for s in sets], pa.int64()),
                "first": pa.array(np.array(first, np.uint64).view(np.int64)),
                "second": pa.array(np.array(second, np.uint64).view(np.int64))})
    return sign


def _chosen_sets(block: pa.Table, chosen: pa.Table, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows and shingle sets of the block's documents that stand for their class."""
    wanted = np.isin(block["row"].to_numpy(), chosen["row"].drop_null().to_numpy())
    block = block.filter(pa.array(wanted)).sort_by("row")
    return block["row"].to_numpy(), sets_of(keys.as_bytes(block["text"]), width)


def counted(shingles: np.ndarray) -> np.ndarray:
    return shingles % np.uint64(CLASSES) == 0


def _ask(width: int, buckets: int, block: pa.Table, chosen: pa.Table) -> pa.Table:
    """How many of the block's sets hold each shingle of the counted class."""
    _, sets = _chosen_sets(block, chosen, width)
    both = np.concatenate([np.zeros(0, np.uint64), *sets])
    distinct, counts = np.unique(both[counted(both)], return_counts=True)
    owner = int(chosen["block"][0].as_py()) if chosen.num_rows else 0
    return blocks.asked_rows(owner, distinct, counts, buckets)


def _prefixes(width: int, percent: int, block: pa.Table, known: pa.Table) -> pa.Table:
    """Sets that may have a partner: shingles in the common order, and the prefix to meet by."""
    answers = known.filter(pc.is_valid(known["bucket"]))
    rows, sets = _chosen_sets(block, known, width)
    copies = known.filter(pc.is_valid(known["row"])).sort_by("row")["copies"].to_pylist()
    both = np.concatenate([np.zeros(0, np.uint64), *sets])
    distinct, totals = np.unique(both[counted(both)]), blocks.answer(answers)
    out = {name: [] for name in ("row", "n", "copies", "extra", "shingles", "meets")}
    for row, same, own in zip(rows.tolist(), copies, sets):
        n = len(own)
        if not n:
            continue
        # Shingles that aren't counted follow the others, by key, and may be shared.
        often = np.full(n, np.iinfo(np.int64).max)
        mine = counted(own)
        often[mine] = totals[np.searchsorted(distinct, own[mine])]
        order = np.lexsort((own, often))
        own, often = own[order], often[order]
        base = n - -(-percent * n // 100) + 1
        shared = often[:base] > 1
        if not shared.any():
            continue
        cost = np.minimum(often[:base][shared], 1 << 20).sum()
        extra = min(LONGEST, int(np.log2(cost / CHEAP)) + 1) if cost > CHEAP else 0
        out["row"].append(row)
        out["n"].append(n)
        out["copies"].append(same)
        out["extra"].append(min(extra, n - base))
        # A shingle that no other set holds can't be shared; 0 keeps its place in the prefix.
        out["shingles"].append(np.concatenate([
            np.where(often[:base + LONGEST] > 1, own[:base + LONGEST], 0), own[base + LONGEST:][often[base + LONGEST:] > 1],
        ]).astype(np.uint64).tobytes())
        out["meets"].append(own[:base][shared].view(np.int64).tolist())
    return pa.table({"row": pa.array(out["row"], pa.int64()), "n": pa.array(out["n"], pa.int64()),
                     "copies": pa.array(out["copies"], pa.int64()), "extra": pa.array(out["extra"], pa.int32()), "shingles": pa.array(out["shingles"], pa.binary()),
                     "meets": pa.array(out["meets"], pa.list_(pa.int64()))})


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of some sets."""
    flat = np.concatenate(sets)
    distinct, place, often = np.unique(flat, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    useful = often[place] > 1
    place, owner = np.unique(place[useful], return_inverse=True)[1], owner[useful]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(place.max(initial=-1)) + 1, 4096):
        some = (place >= first) & (place < first + 4096)
        held = np.zeros((len(sets), min(4096, int(place.max()) + 1 - first)), np.float32)
        held[owner[some], place[some] - first] = 1
        out += held @ held.T
    return out


def _links(percent: int, group: pa.Table) -> pa.Table:
    """Links that join the members of each group that shares a task, and how many documents each member is linked with.

    A count is a row without ``dst``.
    """
    group = group.sort_by([("leader", "ascending"), ("tile", "ascending"), ("row", "ascending")])
    leaders, tiles = group["leader"].to_numpy(), group["tile"].to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], (leaders[1:] != leaders[:-1]) | (tiles[1:] != tiles[:-1])]))
    rows, sizes, extras, copies, parts = (group[c].to_numpy() for c in ("row", "n", "extra", "copies", "part"))
    counts_part = np.array(group["counts_part"].to_pylist(), bool)
    earlier = [np.array(x, np.int64) for x in group["earlier"].to_pylist()]
    shingles = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
    found, linked_rows, linked_with = [], [], []
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)]):
        if b - a < 2:
            continue
        n = sizes[a:b]
        base = n - -(-percent * n // 100) + 1
        asked = np.minimum(extras[a:b][:, None], extras[a:b][None])
        close = 100 * np.minimum(n[:, None], n[None]) >= percent * np.maximum(n[:, None], n[None])
        # As many shared shingles as the shorter of two extensions asks for, within prefixes that long.
        for extra in np.unique(asked[close]).tolist():
            heads = [s[:size + extra][s[:size + extra] > 0] for s, size in zip(shingles[a:b], base.tolist())]
            close &= (asked != extra) | (overlaps(heads) >= extra + 1)
        np.fill_diagonal(close, False)
        if not close.any():
            continue
        left = np.flatnonzero(close.any(1))
        same = overlaps([shingles[a + i][shingles[a + i] > 0] for i in left.tolist()])
        n = n[left]
        linked = close[np.ix_(left, left)] & (100 * same >= percent * (n[:, None] + n[None] - same))
        # Count the links of pairs that meet nowhere before.
        at = a + left
        new = linked & ((parts[at][:, None] != parts[at][None]) | counts_part[at][:, None])
        if new.any():
            new &= overlaps([earlier[i] for i in at.tolist()]) == 0
        linked_rows.append(rows[at])
        linked_with.append(new @ copies[at])
        # Walk the links breadth first; the steps taken join all that belong together.
        new = np.ones(len(left), bool)
        for start in range(len(left)):
            front = [start] if new[start] else []
            new[start] = False
            while front:
                at = front.pop()
                steps = np.flatnonzero(linked[at] & new)
                new[steps] = False
                front.extend(steps.tolist())
                found.extend((rows[a + left[at]], rows[a + left[s]]) for s in steps.tolist())
    links = pa.table({"src": pa.array([x for x, _ in found], pa.int64()), "dst": pa.array([x for _, x in found], pa.int64())})
    counts = pa.table({"src": np.concatenate([np.zeros(0, np.int64), *linked_rows]),
                       "links": np.concatenate([np.zeros(0, np.int64), *linked_with])})
    return pa.concat_tables([links, counts.filter(pc.greater(counts["links"], 0))], promote_options="default") \
        .select(["src", "dst", "links"])


def near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT,
                doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's group of near copies: row, doc_id, n_shingles, n_links, component_id and first_row.

    Two documents are linked when their shingle sets share at least
    ``percent`` percent of their union.  ``n_links`` counts the other documents
    linked with this one, exact copies included.  ``component_id`` is the smallest id
    reachable over links, ``first_row`` the group's first row.  Texts without words, null among them, are alone.
    Repeated rows and ids are documents of their own.  ``row`` is the number
    that ``blocks.numbered`` gives the row.
    """
    dealt, n_blocks = blocks.in_blocks(docs, F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = blocks.stored(dealt.mapInArrow(
        _signatures(width), "row long, block long, doc_id long, n long, first long, second long"))
    classes = signed.where("n > 0").groupBy("first", "second", "n").agg(
        F.min(F.struct("row", "block")).alias("stands"), F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("copies"))
    classes = blocks.stored(classes.select("*", "stands.*").drop("stands"))
    chosen = classes.select("block", "row", "copies")

    texts = blocks.by_block(dealt.select("block", "row", "text"), n_blocks)
    buckets = n_blocks * (blocks.BLOCK_BYTES // 6 // CLASSES) // BUCKET_KEYS + 1
    asked = texts.groupBy("block").cogroup(chosen.groupBy("block")).applyInArrow(
        lambda block, some: blocks.tidied(_ask(width, buckets, block, some)), blocks.ASKED)
    answers = blocks.stored(blocks.totals(asked))
    known = answers.unionByName(chosen, allowMissingColumns=True)
    sets = blocks.stored(texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        lambda block, some: blocks.tidied(_prefixes(width, percent, block, some)),
        "row long, n long, copies long, extra int, shingles binary, meets array<long>"))

    meets = sets.select("row", F.explode("meets").alias("shingle"))
    leaders = meets.groupBy("shingle").agg(F.min("row").alias("leader"), F.count(F.lit(1)).alias("m")).where("m > 1")
    members = blocks.stored(meets.join(leaders, "shingle").select("row", "leader").distinct())
    sizes = members.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / (TILE // 2)).cast("int").alias("parts"))
    large = sizes.where("parts > 2")
    # Members of a large group are cut into parts; every two parts meet in one tile.
    before = Window.partitionBy("row").orderBy("leader").rowsBetween(Window.unboundedPreceding, -1)
    placed = members.withColumn("earlier", F.collect_list("leader").over(before))
    placed = placed.join(broadcast_if_small(large), "leader", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")
    placed = placed.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Members of one part meet in every tile of the part; the one with the first other part counts their links.
    placed = placed.where("parts = 1 or other <> part").select(
        "row", "leader", "earlier", "part", F.expr("parts = 1 or other = if(part = 0, 1, 0)").alias("counts_part"),
        (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("tile"))
    tasks = F.pmod(F.xxhash64("leader", "tile"), F.lit(16 * n_blocks))
    found = blocks.stored(placed.join(sets.drop("meets"), "row").withColumn("task", tasks).groupBy("task").applyInArrow(
        lambda group: blocks.tidied(_links(percent, group)), "src long, dst long, links long"))
    links = found.where("dst is not null").select("src", "dst")
    counts = found.where("dst is null").groupBy(F.col("src").alias("row")).agg(F.sum("links").alias("links"))

    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    joined = connected_components(both.select(F.col("src").alias("id")).distinct(), both)
    named = joined.withColumnRenamed("id", "row").join(classes, "row").join(counts, "row")
    groups = named.groupBy("component").agg(F.min("smallest").alias("component_id"), F.min("row").alias("first_row"))
    renamed = named.select("first", "second", "n", "component", "links").join(groups, "component").drop("component")
    per_class = classes.select("first", "second", "n", "smallest", "row", "copies").join(
        broadcast_if_small(blocks.stored(renamed)), ["first", "second", "n"], "left")
    per_class = per_class.select("first", "second", "n", F.coalesce("component_id", "smallest").alias("component_id"),
                                 F.coalesce("first_row", "row").alias("first_row"),
                                 (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = signed.join(per_class, ["first", "second", "n"], "left")
    return out.select("row", "doc_id", F.col("n").alias("n_shingles"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("first_row", "row").alias("first_row"),
                      F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
