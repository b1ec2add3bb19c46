"""Published relations are found by name in other sessions."""

from sluice.plans import jobs, publish

from comparison import assert_same_as_sql, data_dir, rows_of


def test_another_session_reads_every_relation_by_name(spark):
    folder = data_dir("sf0.001")
    for _ in range(2):
        assert_same_as_sql(jobs.publish_warehouse(spark, folder), folder, publish.PUBLISHED_ROWS_SQL)
    other = spark.newSession()
    assert rows_of(other.sql("select * from marts.dim_customers")) == rows_of(jobs.dim_customers(spark, folder))
    assert rows_of(other.table("staging.stg_petroleum_import_export")) == rows_of(jobs.stg_petroleum_import_export(spark, folder))
