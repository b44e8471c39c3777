"""Tests that training retains only the on-disk data its result depends on."""

import numpy as np
import pyarrow as pa

from broadsheet.operators.factorization import packets


def test_packets_are_built_zero_copy_and_received_in_sender_order():
    vectors = np.arange(12.0).reshape(6, 2)
    sender_5_packets = packets.build_packets(5, np.zeros(2, int), vectors[4:])
    sender_1_packets = packets.build_packets(1, np.zeros(4, int), vectors[:4])
    assert sender_1_packets["data"].chunk(0).buffers()[2].address == vectors.ctypes.data
    np.testing.assert_array_equal(
        packets.receive_vectors(
            pa.concat_tables([sender_5_packets, sender_1_packets]), 2
        ),
        vectors,
    )
