"""Streams over a folder where feed files land in two waves, with a restart in between."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from hotcube import queries as Q
from hotcube.plans.hotspots import hotspots_from_lines, line_cells, line_counts
from hotcube.sources.lines import parse_rejects
from hotcube.streaming import cells as S


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _land(lines, folder, names):
    for i, name in enumerate(names):
        lines.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def _files(lines):
    return [r[0] for r in lines.groupBy("source_file").agg(F.min("received_at").alias("t"))
            .orderBy("t").select("source_file").collect()]


def _two_waves(spark, sf, scratch, run):
    lines = spark.read.parquet(f"{sf}/trip_lines.parquet")
    names = _files(lines)
    src = f"{scratch}/landing"
    _land(lines, src, names[:2])
    run(S.line_stream(spark, src, name_glob="*.parquet", files_per_batch=1))
    for i, name in enumerate(names[2:], start=2):
        lines.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{src}/part={i:03d}")
    return lines, run(S.line_stream(spark, src, name_glob="*.parquet", files_per_batch=1))


def test_counts_hotspots_and_alerts_after_restart(spark, sf001, scratch):
    root = f"{scratch}/state"

    def run(stream):
        return S.run_cell_stream(stream, root, hotspots=True, alert_threshold=20)

    lines, sink = _two_waves(spark, sf001, scratch, run)
    assert _sorted(sink.counts()) == _sorted(line_counts(lines))
    assert _sorted(sink.top().select("rank", "lat_cell", "lon_cell", "t_idx", "z_score")) == \
        _sorted(hotspots_from_lines(lines))
    pts = line_cells(lines, keep=("received_at",))
    nth = F.row_number().over(Window.partitionBy("lat_idx", "lon_idx", "t_idx").orderBy("received_at", "line_id"))
    want = pts.withColumn("n", nth).where(F.col("n") == 20).select(
        "lat_idx", "lon_idx", "t_idx", F.col("line_id").alias("alert_line_id"), F.col("received_at").alias("alerted_at"))
    assert _sorted(sink.alerts()) == _sorted(want)


def test_replayed_batch_is_not_counted_twice(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet")
    sink = S.CellCountSink(spark, f"{scratch}/s")
    sink(lines, 0)
    sink(lines, 0)
    assert _sorted(sink.counts()) == _sorted(line_counts(lines))


def test_rejects_once_after_restart(spark, sf001, scratch):
    root = f"{scratch}/q"
    lines, out = _two_waves(spark, sf001, scratch, lambda s: S.stream_parse_rejects(s, root))
    assert _sorted(out) == _sorted(parse_rejects(lines))


def test_windowed_counts_cover_every_point(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet")
    stream = S.line_stream(spark, sf001, name_glob="trip_lines.parquet")
    out = S.stream_windowed_counts(stream, f"{scratch}/w", watermark="400 days")
    assert out.agg(F.sum("point_count")).first()[0] == line_cells(lines).count()


def test_watermark_drops_late_lines(spark, sf001, scratch):
    root = f"{scratch}/late"
    lines, out = _two_waves(spark, sf001, scratch, lambda s: S.stream_windowed_counts(s, root, watermark="1 day"))
    assert 0 < out.agg(F.sum("point_count")).first()[0] < line_cells(lines).count()


def test_streams_read_a_table_of_several_files(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/trip_lines.parquet")
    lines.repartition(3).write.parquet(f"{scratch}/trip_lines.parquet")
    assert _sorted(Q.stream_parse_rejects(spark, scratch)) == _sorted(parse_rejects(lines)) != []
    assert _sorted(Q.stream_cell_counts(spark, scratch)) == _sorted(line_counts(lines)) != []


def test_no_lines_no_rejects(spark, scratch):
    spark.createDataFrame([], S.LINE_SCHEMA).limit(0).write.parquet(f"{scratch}/feed/none")
    assert S.stream_parse_rejects(S.line_stream(spark, f"{scratch}/feed", name_glob="*.csv"), f"{scratch}/out").collect() == []
