"""Replacing a catalog table has the same safety guarantees as replacing a path-based table."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from nextread.sources.locations import Namespace, UnreadableTableError


def test_failed_write_preserves_table_and_needs_no_cleanup(spark):
    namespace = Namespace(spark, "switched")
    with pytest.raises(UnreadableTableError):
        namespace.read("numbers")
    namespace.replace("numbers", spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        namespace.replace(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id"),
        )
    assert spark.table("switched.numbers").count() == 3

    assert (
        namespace.replace("numbers", namespace.read("numbers").union(spark.range(2)))
        == 5
    )
    assert spark.table("switched.numbers").count() == 5
    assert [spark.table(name).count() for name in namespace.replaced_entries()] == [3]


def test_read_falls_back_to_previous_version_during_table_swap(spark):
    namespace = Namespace(spark, "halfway")
    namespace.replace("numbers", spark.range(3))
    spark.sql("ALTER TABLE halfway.numbers RENAME TO halfway.numbers__replaced_1")
    assert namespace.read("numbers").count() == 3
    assert namespace.replaced_entries() == []


def test_rejects_same_explicit_catalog_for_source_and_output(open_workspace):
    open_workspace(source="gold", output="recommender")
    with pytest.raises(ValueError, match="read-only"):
        open_workspace(
            source="spark_catalog.gold", output=" Spark_Catalog.recommender "
        )
