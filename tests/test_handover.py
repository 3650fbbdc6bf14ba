"""Models and valuations saved by one command can be loaded by another."""

import pytest

from patronage.cli import main
from patronage.errors import InputError
from patronage.jobs.handover import combine_valuations_job, fit_then_score_job
from patronage.sources.model_files import load_models
from tests import by_hand
from tests.comparison import assert_same_rows, run_named_sql


def test_separate_fit_and_score_commands_match_chained_job(
    spark, small, tmp_path, capsys
):
    def run(command: str, *options: str) -> int:
        return main([command, "--input", small, "--output", str(tmp_path), *options])

    assert run("fit_bgnbd") == 0
    assert run("score_export_customers", "--models", str(tmp_path)) == 1
    assert "does not hold positive parameters" in capsys.readouterr().err
    assert (
        run("fit_gamma_gamma")
        == run("score_export_customers", "--models", str(tmp_path))
        == 0
    )

    scores_df = fit_then_score_job(spark, small)
    models = load_models(spark, str(tmp_path))
    assert_same_rows(
        scores_df, spark.read.parquet(f"{tmp_path}/scores"), tolerance=1e-6
    )
    rfm_cols = scores_df.columns[:5]
    assert_same_rows(
        scores_df.select(rfm_cols),
        run_named_sql(small, "score_export_customers").select(rfm_cols),
    )
    pdf = scores_df.toPandas()
    expected_clv = [
        by_hand.model_value(models, customer) for customer in pdf.itertuples()
    ]
    assert len(expected_clv) > 0 and pdf.bgnbd_clv.tolist() == pytest.approx(
        expected_clv, rel=1e-6
    )


def test_combines_saved_valuations_without_invoice_lines(spark, awkward, tmp_path):
    expected = combine_valuations_job(spark, awkward, output=str(tmp_path))
    tables = {
        name: f"{tmp_path}/{name}" for name in ("simple_valuation", "model_valuation")
    }
    assert_same_rows(combine_valuations_job(spark, "nowhere", **tables), expected)
    for path, message in [
        ("simple_valuation", "lacks the columns prob_alive"),
        ("no", "cannot read"),
    ]:
        with pytest.raises(InputError, match=message):
            combine_valuations_job(
                spark, "", **tables | {"model_valuation": f"{tmp_path}/{path}"}
            )
