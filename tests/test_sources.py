import json
import os

from logtally.sources import kafka
from logtally.sources.tables import path_exists, read_table, stream_table
from logtally.sources.textfile import read_numbered_lines
from logtally.operators.lookup import app_lookup


def test_starting_offsets_json(spark):
    pos = spark.createDataFrame([("a", 0, 12), ("a", 1, -1)], "topic string, partition int, next_offset long")
    got = json.loads(kafka.starting_offsets(pos, {"a": 3, "b": 1}))
    assert got == {"a": {"0": 12, "1": -2, "2": -2}, "b": {"0": -2}}


def test_reader_options():
    opts = kafka._reader_options("h:9092", ["x", "y"], None, 1000, 64, {"kafka.security.protocol": "SSL"})
    assert opts["subscribe"] == "x,y" and opts["startingOffsets"] == "latest"
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["minPartitions"] == "64"
    assert opts["kafka.security.protocol"] == "SSL"


def test_numbered_lines_keep_carriage_returns(spark, workdir):
    path = os.path.join(workdir, "lookup.txt")
    with open(path, "w", newline="") as fh:
        fh.write("# owners\n\nshop:web=retail\r\nshop:web=sales\n a:b\n")
    lines = read_numbered_lines(spark, path)
    assert [tuple(r) for r in lines.orderBy("line_no").collect()] == [
        (1, "# owners"), (2, ""), (3, "shop:web=retail\r"), (4, "shop:web=sales"), (5, " a:b"),
    ]
    got = {r["app_key"]: r["mapping"] for r in app_lookup(lines).collect()}
    assert got == {"shop": "web=sales", " a": "b"}


def test_unreadable_lookup_raises(spark, workdir):
    import pytest

    with pytest.raises(Exception):
        read_numbered_lines(spark, os.path.join(workdir, "missing.txt")).collect()


def test_tables_and_paths(spark, sf001, workdir):
    assert path_exists(spark, sf001) and not path_exists(spark, os.path.join(workdir, "nope"))
    assert read_table(spark, sf001, "app_mapping_lines").count() > 0
    assert stream_table(spark, sf001, "log_messages").isStreaming


def test_versions_read_latest_marked(spark, workdir):
    from logtally.sources.versions import current_version, read_version, write_version

    root = os.path.join(workdir, "table")
    schema = spark.createDataFrame([("a", 1)], "word string, count long").schema
    assert current_version(spark, root) is None
    assert read_version(spark, root, schema).count() == 0
    assert write_version(spark.createDataFrame([("a", 1)], schema), root) == 1
    assert write_version(spark.createDataFrame([("a", 2), ("b", 1)], schema), root) == 2
    # an unfinished write: data without a marker is not a version
    spark.createDataFrame([("z", 9)], schema).write.parquet(os.path.join(root, "version=3"))
    assert current_version(spark, root) == 2
    assert sorted(tuple(r) for r in read_version(spark, root, schema).collect()) == [("a", 2), ("b", 1)]
    assert [tuple(r) for r in read_version(spark, root, schema, 1).collect()] == [("a", 1)]


def test_is_dir(spark, sf001, workdir):
    from logtally.sources.tables import is_dir

    assert is_dir(spark, workdir) and not is_dir(spark, os.path.join(sf001, "log_messages.parquet"))
    assert not is_dir(spark, os.path.join(workdir, "missing"))
