"""Test the command-line interface."""

import shlex

import pytest

from ridelake import cli
from ridelake.schemas import YELLOW
from tests.support import at, collect_sorted_rows, trip, write_file

pytestmark = pytest.mark.usefixtures("spark")


def run(command):
    cli.main(shlex.split(command))


def test_ingested_month_is_queryable_with_sql(tmp_path, capsys):
    write_file(tmp_path / "hv_2019-01.parquet", [trip(), trip()])
    (tmp_path / "zones.csv").write_text(
        "locationid,borough,zone_name,service_zone\n1,North,Harbour,Boro Zone\n"
    )
    raw_args = f"--raw-root {tmp_path}/raw"
    warehouse_args = f"--warehouse {tmp_path}/warehouse --database from_cli"
    run(
        f"land-scheduled --logical-date 2019-03-01 --source {tmp_path}/hv_{{month}}.parquet {raw_args}"
    )
    run(f"load --month 2019-01 {raw_args} --target {tmp_path}/trips")
    run(
        f"build {warehouse_args} --trips-path {tmp_path}/trips --zones {tmp_path}/zones.csv --trial --trial-rows 1"
    )
    capsys.readouterr()
    run(
        f"sql {warehouse_args} --query 'SELECT max(pickup_zone) || count(*) FROM from_cli_trial.trip_fact'"
    )
    assert "Harbour1" in capsys.readouterr().out


def test_streaming_and_revenue_jobs_read_from_raw_area(spark, awkward_dir, tmp_path):
    raw_root = f"{tmp_path}/raw"
    zones_args = f"--zones {awkward_dir}/zone_lookup.parquet"
    write_file(tmp_path / "hv_2019-01.parquet", [trip(), trip()])
    run(
        f"land --service hv --first 2019-01 --last 2019-01 --source {tmp_path}/hv_{{month}}.parquet --raw-root {raw_root}"
    )
    run(
        f"stream-dedup --raw-root {raw_root} --checkpoint {tmp_path}/progress --files-per-batch 1 --target {tmp_path}/once"
    )
    assert spark.read.parquet(f"{tmp_path}/once").count() == 1
    warehouse_args = f"--warehouse {tmp_path}/warehouse --database revenue_from_cli"
    run(
        f"publish-revenue {warehouse_args} --feeds {raw_root} {zones_args} --output {tmp_path}/revenue --format csv"
    )
    revenue = spark.read.csv(f"{tmp_path}/revenue", header=True)
    assert collect_sorted_rows(revenue, "revenue_zone", "revenue_fare") == [
        ("Harbour", "20.00")
    ]


def test_chained_jobs_consume_upstream_outputs(spark, tmp_path, capsys):
    lake = tmp_path
    taxi_trip = {
        "tpep_pickup_datetime": at("2019-01-15"),
        "pulocationid": 1,
        "total_amount": 5.0,
    }
    write_file(lake / "in/yellow_2019-01.parquet", [taxi_trip], YELLOW.schema)
    write_file(lake / "in/hv_2019-01.parquet", [trip()])
    write_file(
        lake / "in/corrected.parquet",
        [trip(), trip(), trip("2019-01-16", trip_miles=0.0)],
    )
    (lake / "in/zones.csv").write_text(
        "id,borough,zone,service_zone\n1,North,Harbour,Boro Zone\n"
    )
    raw_args = f"--raw-root {lake}/raw"
    trips_path = f"{lake}/trips"
    zones_args = f"--zones {lake}/raw/zone_lookup"
    warehouse_args = f"--warehouse {lake}/warehouse --database chained"
    for command in (
        f"convert-zones --source {lake}/in/zones.csv {raw_args}",
        f"sort-loose-files --folder {lake}/in --pattern hv_* --service hv {raw_args}",
        f"sort-loose-files --folder {lake}/in --pattern yellow_* --service yellow {raw_args}",
        f"conform --service yellow {raw_args} --target-root {lake}/conformed",
        f"refresh-services {warehouse_args} --raw-root {lake}/conformed --services yellow",
        f"publish-taxi-months --service yellow --batches {lake}/conformed/yellow {zones_args} --root {lake}/published",
        f"load-scheduled-table {warehouse_args} --logical-date 2019-04-01 {raw_args}",
        f"count-tables {warehouse_args} --output {lake}/counts",
        f"backfill --start 2019-03 --end 2019-03 {raw_args} --target {trips_path}",
        f"land-correction --path {lake}/in/corrected.parquet --month 2019-01 --revision 1 {raw_args}",
        f"apply-corrections --reissues {lake}/raw/hv_reissues --target {trips_path}",
        f"refresh-fact --trips {trips_path} {zones_args} --month 2019-01 --target {lake}/fact",
        f"compact --table {lake}/fact --rows-per-file 1",
        f"merge-revenue --trips {trips_path} --month 2019-01 --table {lake}/revenue",
        f"refresh-models {warehouse_args} --trips-path {trips_path} {zones_args} --severities relationship_pickup_zone=error",
        f"data-dictionary {warehouse_args} --models zone_dimension --output {lake}/dictionary",
        f"load --month 2019-01 {raw_args} --target {lake}/json --storage json --storage-options compression=gzip",
        f"cluster {warehouse_args} --trips {trips_path} --buckets 2",
        f"dedup --raw {trips_path} --output {lake}/once",
        f"sample --raw {trips_path} {zones_args} --one-in 2 --output {lake}/sample",
        f"split-implausible --raw {trips_path} --target {lake}/clean --quarantine {lake}/doubtful --max-duration 0.5",
        f"pickups-between --stored {trips_path} {zones_args} --start 2019-01-16 --end 2019-02-01 --output {lake}/range",
        f"store-sketches --raw {trips_path} --table {lake}/sketches",
        f"estimate-distinct --table {lake}/sketches --output {lake}/estimates",
    ):
        run(command)

    assert "quarantine: 1 rows" in capsys.readouterr().out
    expected_counts = {
        "published/yellow": 1,
        "counts": 2,
        "fact": 3,
        "revenue": 1,
        "once": 2,
        "sample": 2,
        "clean": 2,
    }
    expected_counts |= {"doubtful": 1, "range": 1, "estimates": 2, "dictionary": 4}
    assert len(list(lake.glob("json/*/*/*.json.gz"))) == 1
    assert {
        name: spark.read.parquet(f"{lake}/{name}").count() for name in expected_counts
    } == expected_counts
    assert (
        spark.table("chained.yellow_trips").count(),
        spark.table("chained.trips_by_base").count(),
    ) == (1, 3)


def test_query_does_not_overwrite_existing_output(spark, awkward_dir, tmp_path):
    command = f"query source_freshness --data-dir {awkward_dir} --as-of 2000-01-01T00:00 --output {tmp_path}/out"
    run(command)
    assert set(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "test_status")
    ) == {("error",)}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(command)


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(f"{job} --help")
    assert exc_info.value.code == 0 and job in capsys.readouterr().out


def test_unknown_service_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        run("conform --service ferry --raw-root a --target-root b")
    assert "choose from hv, yellow, green, fhv" in capsys.readouterr().err
