"""Operators return the same rows after losing shuffle output, as happens on executor failure."""

import pytest

from patronage.llm import queries
from patronage.llm.chat import TokenBudget, build_chat_windows
from patronage.llm.repair import ConversationRepair
from patronage.runtime import materialise
from patronage.sources.readers import read_raw_table
from tests.llm.corpora import as_multiset, tokenizer_file


def split_conversations(spark, source):
    turns = read_raw_table(spark, source, "conversations")
    return queries.digest_windows(
        build_chat_windows(turns, TokenBudget(segment_turns=3))
    )


def repaired_conversations(spark, source):
    return ConversationRepair(
        read_raw_table(spark, source, "conversations"), block_rows=3
    ).report()


def mixture(spark, source):
    tokenizer_file(queries.ID_TOKENIZER)
    return queries.training_mixture(spark, source)


def token_ids(spark, source):
    tokenizer_file(queries.ID_TOKENIZER)
    return queries.stored_token_ids(spark, source)


def lose_shuffle_output(df) -> int:
    """Run the shuffles for ``df``, drop each one's first map output and return the shuffle count."""
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    df._jdf.queryExecution().toRdd()
    new_ids = get_shuffle_ids() - existing_ids
    for shuffle_id in new_ids:
        tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().shuffleServerId()
        )
    return len(new_ids)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.archived_pages,
        queries.near_copy_groups,
        queries.document_languages,
        queries.importance_sample,
        mixture,
        repaired_conversations,
        split_conversations,
        token_ids,
    ],
)
def test_recovers_from_shuffle_loss_before_every_checkpoint_and_write(
    spark, small, monkeypatch, query
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = as_multiset(query(session, small))
    df_class = type(session.range(0))
    loss_counts = []
    original_checkpoint = df_class.checkpoint
    get_writer = df_class.write.fget

    def checkpoint_after_loss(df):
        loss_counts.append(lose_shuffle_output(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_after_loss)
    monkeypatch.setattr(
        df_class, "write", property(lambda df: get_writer(materialise(df)))
    )
    assert as_multiset(materialise(query(session, small))) == expected
    assert sum(loss_counts) > 0
