"""Tests that large SGD partitions receive their packets in bounded chunks."""

import numpy as np

from broadsheet.operators.factorization import packets


def test_task_receives_packets_in_ordered_bounded_chunks(spark):
    num_vectors = 6 * packets.MAX_CHUNK_VALUES

    def send(inbox):
        task_id = inbox.records["task"][0].as_py()
        vectors = task_id * num_vectors + np.arange(float(num_vectors))[:, None]
        for chunk_index, row_slice in reversed(
            list(enumerate(packets.pieces(num_vectors, 1)))
        ):
            yield packets.build_packets(
                task_id,
                np.zeros(num_vectors, int)[row_slice],
                vectors[row_slice],
                chunk_index,
            )

    def receive(inbox):
        for row_slice, chunk in inbox.vectors(1):
            np.testing.assert_array_equal(
                chunk[:, 0], np.arange(row_slice.start, row_slice.stop)
            )
            yield packets.records("size", task=[0], number=[len(chunk)])

    df = spark.range(2).selectExpr(
        "'links' AS kind", "int(id) AS task", "X'00' AS data"
    )
    tasks = packets.TrainingTasks(df, 2, 16 * num_vectors, in_pieces=True)
    chunk_sizes = [row.number for row in tasks.run(df, [send, receive]).collect()]
    assert (
        sum(chunk_sizes) == 2 * num_vectors
        and max(chunk_sizes) <= 2 * packets.MAX_CHUNK_VALUES
    )
