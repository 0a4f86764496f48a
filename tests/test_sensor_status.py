"""Changes of a sensor between online and offline, at the edges of a silence."""

import numpy as np

from sparkgrid.streaming.status import changes


def test_a_silence_must_be_longer_than_allowed():
    assert changes(np.array([0, 10, 21]), None, 10) == ([0, 20, 21], [True, False, True])


def test_cutting_a_stream_into_batches_changes_nothing():
    times, whole = np.array([3, 9, 30, 31, 55]), changes(np.array([3, 9, 30, 31, 55]), None, 10)
    for cut in range(1, len(times)):
        first, second = changes(times[:cut], None, 10), changes(times[cut:], int(times[cut - 1]), 10)
        assert (first[0] + second[0], first[1] + second[1]) == whole


def test_nothing_new_is_no_change():
    assert changes(np.zeros(0, np.int64), 5, 10) == ([], [])
