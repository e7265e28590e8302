"""Physical plans: pruning, pushdown, map-side combine, group limits, no Python in hot paths."""

from datadirs import data_dir
from platebook.plans import jobs


def formatted(df) -> str:
    import io
    from contextlib import redirect_stdout

    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ledger_reads_only_needed_columns_and_combines_map_side(spark):
    text = formatted(jobs.monthly_delta(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<export_id:bigint,order_id:string,order_time:string,order_price:string>" in text
    assert "partial_sum" in text
    # Ledger distinct, monthly sums, per-export window: three shuffles, none of raw lines by export.
    assert text.count("+- Exchange") == 3
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_top_names_limit_before_the_shuffle(spark):
    text = formatted(jobs.favorite_restaurants_chart(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(restaurant_name), Not(EqualTo(restaurant_name,))]" in text
    tree = text.split("\n\n")[0]
    assert tree.count("WindowGroupLimit") == 2
    # The tree reads top-down: a group limit below the window's shuffle runs map-side.
    assert tree.rindex("WindowGroupLimit") > tree.index("+- Exchange")


def test_top_tokens_use_take_ordered(spark):
    text = formatted(jobs.approx_top_tokens(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in text


def test_no_python_evaluation_in_spending_and_habits(spark):
    for name in ("spending_dashboard", "eating_hours_chart", "token_counts", "delivery_by_distance"):
        text = formatted(getattr(jobs, name)(spark, data_dir("sf0.01")))
        assert "EvalPython" not in text, name
