SELECT ind_id, maid, os, hh_id, cookie, other_maid, other_os FROM household_edge
