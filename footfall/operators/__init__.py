"""DataFrame operators: audiences, zones, ranges, graphs, sketches and audits."""
