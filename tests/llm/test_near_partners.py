"""Partners that meet in many cells are sent on from one of them."""

import numpy as np
import pyarrow as pa

from clickstar.llm.near_duplicates import _likely


def _cell(posting, signed, places):
    columns = {"posting": pa.array([posting] * 3, pa.int64()), "node": [1, 2, 3], "label": [1, 2, 3], "asks": [True] * 3, "places": pa.array(places, pa.int64())}
    return pa.table(columns | {"postings": pa.array(signed.tolist(), pa.list_(pa.int64()))})


def test_partners_are_found_in_one_of_the_postings_they_share():
    signed = np.stack([np.arange(32), np.arange(32), np.arange(32)])
    signed[1, 20:] += 100  # alike in 20 coordinates
    signed[2, 1:] += 200  # alike in one
    first_half, odd, all_places = 2**16 - 1, 0xAAAAAAAA, 2**32 - 1
    for places, expected in [((all_places, all_places, all_places), 0), ((odd, first_half, all_places), 1), ((odd, first_half - 3, all_places), 3)]:
        shared = [k for k in range(20) if places[0] >> k & places[1] >> k & 1]
        found = {k: _likely(14)(_cell(k, signed, places)).column("node").to_pylist() for k in shared}
        assert len(shared) > 5 and {k: v for k, v in found.items() if v} == {expected: [1, 2]}
