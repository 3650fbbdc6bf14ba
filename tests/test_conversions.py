"""A micro-batch recomputes only the conversions it can affect. All events here are synthetic."""

from datetime import timedelta

from patronage.sources.batch_table import BatchTable
from patronage.sources.output import Output
from patronage.streaming import campaigns, runner
from patronage.streaming.campaigns import stream_campaign_conversions
from tests.comparison import assert_same_rows, run_named_sql
from tests.shop import NAN, START, line, write_table
from tests.work import measured


def contact(contact_id: int, customer_id: str | None, day: float | None) -> dict:
    sent_at = None if day is None else START + timedelta(days=day)
    return {"contact_id": contact_id, "customer_id": customer_id, "sent_at": sent_at}


def sale(line_id: int, customer_id: str | None, day: float | None, **overrides) -> dict:
    feed_fields = {"line_id": line_id, "batch_no": 1, "posted_at": START}
    return line(str(line_id), customer_id, day) | feed_fields | overrides


def write_and_stream_batch(
    spark, data_dir, part: int, contacts: list[dict], sales: list[dict]
):
    write_table(data_dir, "campaign_contacts", contacts, part)
    write_table(data_dir, "invoice_feed", sales, part)
    return stream_campaign_conversions(spark, str(data_dir), f"{data_dir}/out")


def test_unmatched_contacts_are_shuffled_once_after_write(spark, tmp_path, monkeypatch):
    def for_each_measured_batch(
        stream, output, trigger_config, process_batch, is_stored
    ):
        def measure_batch(batch_df, batch_id):
            with measured(spark) as metrics:
                process_batch(batch_df, batch_id)
            rows_shuffled.append(metrics.rows_shuffled)

        runner.for_each_batch(stream, output, trigger_config, measure_batch, is_stored)

    rows_shuffled = []
    monkeypatch.setattr(campaigns, "for_each_batch", for_each_measured_batch)
    contacts = [contact(i, str(i), 0) for i in range(30_000)]
    sales = [sale(i, str(i), 1) for i in range(10)]
    assert write_and_stream_batch(spark, tmp_path, 0, contacts, sales).count() == len(
        sales
    )
    # The write needs three shuffles: deduplication, sales aggregation and sorting.
    assert rows_shuffled[0] < 4.1 * len(contacts), rows_shuffled


def test_new_contact_does_not_rewrite_existing_conversions(spark, tmp_path):
    write_and_stream_batch(
        spark, tmp_path, 0, [contact(1, "ann", 0)], [sale(1, "ann", 1)]
    )
    assert (
        write_and_stream_batch(spark, tmp_path, 1, [contact(2, "ann", 0)], []).count()
        == 2
    )
    written_df = BatchTable.open(
        Output(spark, f"{tmp_path}/out"), "conversions"
    ).last_rows()
    assert [row.contact_id for row in written_df.collect()] == [2]


def test_malformed_duplicate_and_late_events_match_reference_sql_after_each_batch(
    spark, tmp_path
):
    daily_contacts = [contact(day, "ann", day) for day in range(45)]
    malformed_contacts = [
        contact(50, None, 20),
        contact(51, "ann", None),
        contact(52, "", 20),
    ]
    malformed_sales = [
        sale(10, None, 21),
        sale(11, "ann", None),
        sale(12, "ann", 21, invoice_no=None),
        sale(13, "ann", 21, unit_price=NAN),
        sale(14, "", 34),
    ]
    batches = [
        (daily_contacts[::2] + malformed_contacts * 2, [sale(1, "ann", 30)] * 2),
        ([], []),
        (daily_contacts, malformed_sales),
        ([], [sale(1, "ann", 30), sale(2, "ann", 16), sale(3, "ann", 30)]),
    ]
    for part, (contacts, sales) in enumerate(batches):
        result_df = write_and_stream_batch(spark, tmp_path, part, contacts, sales)
        assert_same_rows(
            result_df, run_named_sql(tmp_path, "stream_campaign_conversions")
        )
    assert sorted(row.contact_id for row in result_df.collect()) == [*range(2, 31), 52]
