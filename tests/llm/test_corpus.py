"""Tests for shared operator utilities: output directories, batching and session config."""

import pyarrow as pa
import pytest

from patronage.errors import SettingsError
from patronage.llm import corpus
from patronage.llm.kernels.arrays import BATCH_BYTES, rows_to_batches


def test_batches_of_large_rows_are_split_by_byte_size():
    rows = [(b"x",)] * 5 + [(bytes(BATCH_BYTES // 2),)] * 5
    batches = rows_to_batches(rows, pa.schema({"payload": "binary"}), 4)
    assert list(map(len, batches)) == [4, 3, 2, 1]


def test_rejects_unwritable_task_output_dir(spark, monkeypatch):
    monkeypatch.setattr(corpus, "new_folder", lambda _, folder: folder)
    with pytest.raises(SettingsError, match="cannot write"):
        corpus.create_task_output_dir(spark, "unknown:/tokens")


@pytest.mark.parametrize("chosen", [None, "false"])
def test_store_leaves_session_config_unchanged(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(corpus.SHUFFLE_CLEANUP, chosen)
    original_conf = session.conf.getAll
    assert corpus.store(session.range(3)).count() == 3
    assert session.conf.getAll == original_conf
