"""Published views last in the catalog and equal the relations that reports build on."""

from collections import Counter

import pytest

from strata.plans import views
from strata.plans.warehouse import Warehouse
from strata.sources.landing import Landing
from tests.oracle import assert_same_rows, rows_of_spark

RELATIONS = {
    ("raw", "v_customers"): "raw_customers",
    ("raw", "v_orders"): "raw_orders",
    ("raw", "v_order_details"): "raw_order_details",
    ("raw", "v_products"): "raw_products",
    ("raw", "v_categories"): "raw_categories",
    ("silver", "v_customers_clean"): "silver_customers",
    ("silver", "v_orders_clean"): "silver_orders",
    ("silver", "v_order_details_clean"): "silver_order_details",
    ("gold", "v_dim_customer"): "dim_customer",
    ("gold", "v_dim_product"): "dim_product",
    ("gold", "v_fact_sales"): "fact_sales",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_views_equal_the_dataframe_relations(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert set(views.publish(Landing(spark, root), *views.VIEWS)) == set(RELATIONS)
    later = spark.newSession()
    for (layer, name), relation in RELATIONS.items():
        expected = getattr(Warehouse(spark, root), relation)()
        view = later.table(f"{layer}.{name}")
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in expected.schema], name
        assert_same_rows(rows_of_spark(view), rows_of_spark(expected), name)


def test_profile_counts_what_a_later_session_reads(spark, sf_small):
    found = views.profile_published_layers(spark, sf_small)
    assert found.sparkSession is not spark
    first = rows_of_spark(found)
    assert len(first) == len({(r[0], r[1], r[3]) for r in first})
    counted = {(r[0], r[1], r[3]): r for r in first}
    for (layer, name), relation in RELATIONS.items():
        expected = getattr(Warehouse(spark, sf_small), relation)()
        rows = expected.collect()
        for position, (column, kind) in enumerate(expected.dtypes, 1):
            values = Counter(r[column] for r in rows)
            blank = sum(n for v, n in values.items() if v is not None and not str(v).strip(" ")) if kind == "string" else None
            assert counted[layer, name, column] == (layer, name, position, column, kind, len(rows), values[None], blank)
    assert_same_rows(rows_of_spark(views.profile_published_layers(spark, sf_small)), first, "publishing again")


def test_wide_text_fails_the_raw_view(spark, tmp_path):
    row = spark.createDataFrame([(1, "x" * 51, None)], "CategoryID long, CategoryName string, Description string")
    row.write.parquet(str(tmp_path / "categories.parquet"))
    views.publish(Landing(spark, str(tmp_path)), ("raw", "v_categories"))
    with pytest.raises(Exception, match="longer than 50 characters"):
        spark.table("raw.v_categories").collect()
