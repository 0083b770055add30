import atexit
import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, repeat

from isotherm.concurrency import map_concurrently
from isotherm.filesystem import discard, exists, make_unique_folder
from isotherm.frames import create_small_dataframe
from isotherm.plans.progress import ProgressTracker
from isotherm.queries.sandbox import Sandbox
from isotherm.sources.warehouse import Warehouse, country_table_name
from isotherm.workspace import materialize, release, shared_folder
from tests.builders import Stop, to_multiset, get_parquet_mtimes


def make_df(spark, *rows):
    return create_small_dataframe(spark, rows, "name string, year int")


def test_repeated_append_duplicates_rows_but_replace_is_idempotent(spark, warehouse):
    for _ in range(2):
        warehouse.append("appended", make_df(spark, ("a", 1)))
        warehouse.replace("replaced", make_df(spark, ("a", 1)))
    assert to_multiset(warehouse.table("appended")) == {("a", 1): 2}
    assert to_multiset(warehouse.table("replaced")) == {("a", 1): 1}


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, warehouse):
    warehouse.append("t", make_df(spark, ("a", 1)))
    warehouse.append("t", make_df(spark, ("b", 2)).select("year", "name"))
    assert to_multiset(warehouse.table("t")) == to_multiset([("a", 1), ("b", 2)])
    with pytest.raises(ValueError, match="columns"):
        warehouse.append("t", spark.range(1))


def test_append_respects_max_rows_per_file(spark, warehouse):
    warehouse.append("t", spark.range(10, numPartitions=1), max_rows_per_file=4)
    assert len(get_parquet_mtimes(warehouse.location)) == 3


@pytest.mark.parametrize("create", ["append", "replace"])
def test_append_once_overwrites_only_rows_with_same_label(spark, warehouse, create):
    getattr(warehouse, create)("t", make_df(spark, ("plain", 0)))
    warehouse.append_once("t", make_df(spark, ("first", 1)), "one")
    warehouse.append_once("t", make_df(spark, ("other", 2)), "two")
    warehouse.append_once("t", make_df(spark, ("again", 1)), "one")
    assert to_multiset(warehouse.table("t")) == to_multiset(
        [("plain", 0), ("again", 1), ("other", 2)]
    )


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    warehouse.replace("t", make_df(spark, ("a", 1), ("b", 2)), ["year"])
    warehouse.replace_partitions("t", make_df(spark, ("c", 2), ("d", 3)), ["year"])
    assert to_multiset(warehouse.table("t")) == to_multiset(
        [("a", 1), ("c", 2), ("d", 3)]
    )


def test_replace_drops_all_existing_partitions(spark, warehouse):
    warehouse.replace_partitions("t", make_df(spark, ("a", 1), ("b", 2)), ["year"])
    assert to_multiset(
        warehouse.replace("t", make_df(spark, ("c", 2)), ["year"])
    ) == to_multiset([("c", 2)])


def test_table_can_be_replaced_from_itself_without_accumulating_files(spark, warehouse):
    warehouse.append("t", make_df(spark, ("a", 1)))
    for _ in range(3):
        warehouse.replace("t", warehouse.table("t").withColumn("year", col("year") + 1))
    assert len(get_parquet_mtimes(warehouse.location)) == 2
    warehouse.append("t", make_df(spark, ("b", 2)))
    assert to_multiset(warehouse.table("t")) == to_multiset([("a", 4), ("b", 2)])
    assert to_multiset(
        warehouse.replace("t", warehouse.table("t").drop("year"))
    ) == to_multiset([("a",), ("b",)])


def test_failed_replace_preserves_existing_table(spark, warehouse):
    warehouse.append("t", make_df(spark, ("a", 1)))
    failing_df = warehouse.table("t").withColumn(
        "name", raise_error("lost").cast("string")
    )
    with pytest.raises(SparkRuntimeException):
        warehouse.replace("t", failing_df)
    assert to_multiset(warehouse.table("t")) == to_multiset([("a", 1)])


def test_replace_partitions_can_clear_update_and_add_partitions(spark, warehouse):
    warehouse.replace("t", make_df(spark, ("a", 1), ("b", 2), ("c", None)), ["year"])
    warehouse.replace_partitions(
        "t", make_df(spark, ("d", 4)), ["year"], lambda year: year != 2
    )
    for _ in range(3):
        doubled_df = (
            warehouse.table("t")
            .filter("year IS NULL")
            .withColumn("name", repeat("name", 2))
        )
        warehouse.replace_partitions("t", doubled_df, ["year"])
    assert to_multiset(warehouse.table("t")) == to_multiset(
        [("a", 1), ("c" * 8, None), ("d", 4)]
    )


def test_table_spanning_multiple_folders_can_be_replaced_from_itself(spark, warehouse):
    warehouse.replace("t", make_df(spark, ("a", 1), ("b", 2)), ["year"])
    warehouse.replace_partitions("t", make_df(spark, ("c", 2)), ["year"])
    for _ in range(3):
        replaced_df = warehouse.replace("t", warehouse.table("t"), ["year"])
        assert to_multiset(replaced_df) == to_multiset([("a", 1), ("c", 2)])


def test_externally_created_table_allows_only_compatible_appends_by_name(
    spark, warehouse
):
    table = warehouse.qualified("t")
    columns = "note string, YEAR bigint, name string"
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (name)")
    spark.sql(f"INSERT INTO {table} VALUES ('theirs', 1, 'a')")
    original_ddl = spark.sql(f"SHOW CREATE TABLE {table}").first()
    warehouse.append("t", make_df(spark, ("a", 2), ("b", 3)))
    for incompatible_col in (
        lit(0.5).alias("year"),
        lit("1").alias("year"),
        lit(1).alias("unknown"),
    ):
        with pytest.raises(ValueError, match="cannot hold"):
            warehouse.append("t", spark.range(1).select(incompatible_col))
    with pytest.raises(ValueError, match="made elsewhere"):
        warehouse.replace("t", make_df(spark))
    assert to_multiset(spark.table(table)) == to_multiset(
        [("theirs", 1, "a"), (None, 2, "a"), (None, 3, "b")]
    )
    assert spark.sql(f"SHOW CREATE TABLE {table}").first() == original_ddl


def test_reopen_restores_tables_views_and_progress_without_writing(
    spark, warehouse, reopen
):
    warehouse.append("plain", make_df(spark, ("old", 0)))
    warehouse.replace("plain", make_df(spark, ("a", 1)))
    warehouse.replace(
        "parts", make_df(spark, ("01", 1), ("a/b'", 2), (None, 3)), ["name"]
    )
    warehouse.replace_partitions("parts", make_df(spark, ("01", 4)), ["name"])
    warehouse.define_view(
        "all_years", f"SELECT year FROM {warehouse.qualified('plain')}"
    )
    ProgressTracker(warehouse).record({"step": ["stamp"]})
    mtimes_before = get_parquet_mtimes(warehouse.location)

    reopened = reopen(warehouse)
    assert get_parquet_mtimes(warehouse.location) == mtimes_before
    assert to_multiset(spark.table(reopened.qualified("parts"))) == to_multiset(
        [(4, "01"), (2, "a/b'"), (3, None)]
    )
    assert ProgressTracker(reopened).finished() == {"step": ["stamp"]}
    reopened.append("plain", make_df(spark, ("b", 2)))
    assert to_multiset(spark.table(reopened.qualified("all_years"))) == to_multiset(
        [(1,), (2,)]
    )


def test_reopened_warehouse_never_deletes_files_from_earlier_process(
    spark, warehouse, reopen
):
    warehouse.append("t", make_df(spark, ("a", 1)))
    mtimes_before = get_parquet_mtimes(warehouse.location)
    reopened = reopen(warehouse)
    for _ in range(3):
        reopened.replace("t", make_df(spark, ("b", 2)))
    assert mtimes_before.items() < get_parquet_mtimes(warehouse.location).items()
    assert set(reopened.unused_folders()) == {
        reopened.files("t", version).folder for version in (1, 3)
    }
    assert to_multiset(warehouse.table("t")) == to_multiset([("b", 2)])


@pytest.mark.parametrize(
    "columns, statement", [("*", "SET LOCATION"), ("1, *", "CREATE TABLE")]
)
def test_interrupted_catalog_update_recovers_on_next_access(
    spark, warehouse, monkeypatch, columns, statement
):
    warehouse.replace("t", make_df(spark, ("old", 1)), ["year"])
    df = make_df(spark, ("a", 1), ("b", 2)).selectExpr(columns.split(", "))
    original_sql = spark.sql

    def fail_on_statement(query):
        if statement in query:
            raise Stop
        return original_sql(query)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(spark, "sql", fail_on_statement)
        warehouse.replace("t", df, ["year"])
    assert to_multiset(warehouse.table("t")) == to_multiset(df)


def test_supports_format_options_and_special_characters_in_location(spark, tmp_path):
    folder = tmp_path / "it's a 100% folder"
    orc_warehouse = Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(folder), "orc", {"compression": "zlib"}
    )
    orc_warehouse.append("t", make_df(spark, ("a", 1)))
    orc_warehouse.replace("t", orc_warehouse.table("t"))
    assert to_multiset(orc_warehouse.table("t")) == to_multiset([("a", 1)])
    assert list(folder.rglob("*.zlib.orc"))


@pytest.mark.parametrize("country", ["vm", "V", "VM; DROP", ""])
def test_country_table_name_rejects_invalid_country_codes(country):
    with pytest.raises(ValueError):
        country_table_name(country, "raw")


def test_rejects_sql_injection_and_path_traversal_in_table_names(warehouse):
    for name in ("a`b", "../t"):
        with pytest.raises(ValueError):
            warehouse.table(name)


def test_step_reruns_only_after_failure_or_new_inputs_or_run_label(warehouse):
    def fail():
        raise Stop

    with pytest.raises(Stop):
        ProgressTracker(warehouse, "a").when_due("step", 1, fail)
    executed = []
    for run_label, fingerprint in [("a", 1), ("a", 1), ("a", 2), ("b", 2), ("b", 2)]:
        ProgressTracker(warehouse, run_label).when_due(
            "step", fingerprint, lambda: executed.append((run_label, fingerprint))
        )
    assert executed == [("a", 1), ("a", 2), ("b", 2)]


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    completed = []

    def action(item):
        if item == 0:
            raise Stop
        completed.append(spark.range(item).count())

    with pytest.raises(Stop):
        map_concurrently(spark, action, range(4))
    assert sorted(completed) == [1, 2, 3]


def test_materialized_files_remain_in_shared_folder_until_released(spark):
    df = materialize(spark.range(3))
    folder = shared_folder(spark).removeprefix("file:")
    assert df.count() == 3
    assert all(folder in path for path in df.inputFiles())
    release(df.select("id"))
    assert df.count() == 3
    release(df)
    assert not any(exists(spark, path) for path in df.inputFiles())


def test_discard_deletes_only_paths_created_by_this_process(spark, tmp_path):
    owned_dir = make_unique_folder(spark, str(tmp_path), "own")
    assert not any(
        discard(spark, path)
        for path in (str(tmp_path), f"{owned_dir}/..", f"{owned_dir}x")
    )
    assert discard(spark, owned_dir)
    assert list(tmp_path.iterdir()) == []


def test_sandbox_drops_database_from_persistent_catalog_on_exit(
    spark, sample_dir, monkeypatch
):
    sandbox = Sandbox(spark, sample_dir)
    exit_handlers = []
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.conf, "get", {"spark.sql.catalogImplementation": "hive"}.get
        )
        patch.setattr(atexit, "register", lambda *call: exit_handlers.append(call))
        database = sandbox.warehouse.database
    sandbox.stock_station_table()
    for handler, *args in exit_handlers:
        handler(*args)
    assert not spark.catalog.databaseExists(database)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
