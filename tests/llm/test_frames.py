import pyarrow as pa
import pytest

from cabstand.llm.arrays import RaggedArray, rebatch_by_size, hash_words
from cabstand.llm.frames import join_summary


def test_join_summary_splits_skewed_partition(spark, capsys):
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
        "adaptive.forceOptimizeSkewedJoin": "false",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("batch_rows", [1, 7, 100])
def test_rebatching_is_independent_of_input_batch_size(batch_rows):
    batches = pa.table({"text": [None, "x" * 500, *["x" * 34] * 9]}).to_batches(
        batch_rows
    )
    assert [len(batch) for batch in rebatch_by_size(batches, "text", limit=200)] == [
        2,
        2,
        4,
        3,
    ]


def test_word_hashes_are_position_independent_and_distinct():
    words = [
        "a",
        "a\0",
        "eight-ok",
        "nine-long",
        "x" * 16 + "y" * 8,
        "x" * 8 + "y" * 8 + "x" * 8,
    ]
    hashes = hash_words(
        RaggedArray.of_bytes(
            pa.array([" ".join(words), None, "\t\n".join(reversed(words)) + " "])
        )
    )
    assert hashes.lengths.tolist() == [6, 0, 6] and len(set(hashes[0])) == 6
    assert hashes[0].tolist() == hashes[2][::-1].tolist()
