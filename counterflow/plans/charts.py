"""Render published series as a static website: one SVG chart per counter, plus paginated index pages."""

import html
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    flatten,
    format_string,
    greatest,
    least,
    lit,
    regexp_replace,
    rint,
    sort_array,
    struct,
    transform,
    when,
)

from counterflow.functions.numbers import integer_divide
from counterflow.sinks.files import write_files
from counterflow.sinks.reports import ReportFolder
from counterflow.sinks.tables import StoredTable, unpartitioned
from counterflow.traffic.series import compute_pixel_envelope
from counterflow.workspace import staged

WIDTH = 2100
HEIGHT = 900

_RENDERED_SERIES_SCHEMA = "station_id bigint, path string"

# Placeholders: title, y-axis maximum, y-axis minimum, first timestamp, last timestamp, polyline points.
_CHART_TEMPLATE = f"""\
<svg xmlns="http://www.w3.org/2000/svg" viewBox="-200 -90 {WIDTH + 240} {HEIGHT + 160}" font-size="28">
<text y="-35" font-size="40">%s</text>
<text x="-15" y="20" text-anchor="end">%s</text><text x="-15" y="{HEIGHT}" text-anchor="end">%s</text>
<text y="{HEIGHT + 45}">%s</text><text x="{WIDTH}" y="{HEIGHT + 45}" text-anchor="end">%s</text>
<text transform="translate(-40 {HEIGHT // 2}) rotate(-90)" text-anchor="middle">Bikes, both directions</text>
<path d="M0 0V{HEIGHT}H{WIDTH}" fill="none" stroke="gray"/>
<polyline points="%s" fill="none" stroke="steelblue" stroke-width="2" stroke-linecap="round"/>
</svg>
"""
_FIGURE_TEMPLATE = (
    '<p><a href="%1$s"><img src="%1$s" alt="%2$s" loading="lazy"></a></p>'
)
_PAGE_TEMPLATE = '<!doctype html>\n<meta charset="utf-8">\n<title>%1$s</title>\n<h1>%1$s</h1>\n%2$s\n'
_NEXT_PAGE_TEMPLATE = '<p><a href="%s">More counters</a></p>'


def publish_charts(report: ReportFolder, charts_per_page: int = 200) -> DataFrame:
    """Write `station_<id>.svg` for every indexed counter, then `index.html`; return the files and their sizes.

    Charts already rendered from the series the index points to are skipped. File sizes are bounded:
    a chart has at most four points per pixel column, and the index is paginated.
    """
    index = report.index().withColumn(
        "chart_file", regexp_replace("file_name", r"\.png\z", ".svg")
    )
    render_state = StoredTable(
        report.spark,
        f"{report.folder}/charted",
        _RENDERED_SERIES_SCHEMA,
        unpartitioned(),
        ["station_id"],
    )
    pending = staged(index.join(render_state.read(), render_state.columns, "left_anti"))
    # Invalidate these charts first: if rendering fails, it is unknown which series version they show.
    render_state.append(pending.withColumn("path", lit(None).cast("string")))
    charts = write_files(
        _render_charts(report.indexed_series(pending), pending), report.folder
    )
    render_state.append(pending)
    render_state.compact()
    return charts.unionByName(
        write_files(
            _render_pages(index, report.page_title, charts_per_page), report.folder
        )
    )


def _render_charts(series: DataFrame, index: DataFrame) -> DataFrame:
    pixel_totals = array("first_total", "min_total", "max_total", "last_total").alias(
        "totals"
    )
    envelopes = (
        compute_pixel_envelope(series, WIDTH)
        .groupBy("station_id")
        .agg(
            sort_array(collect_list(struct("pixel", pixel_totals))).alias("pixels"),
            F.min("min_total").alias("lowest"),
            F.max("max_total").alias("highest"),
            F.min("first_ts").cast("string").alias("first_ts"),
            F.max("last_ts").cast("string").alias("last_ts"),
        )
    )
    y_min = least("lowest", lit(0.0))
    y_max = greatest("highest", lit(1.0))

    def to_svg_points(pixel: Column) -> Column:
        y_coords = transform(
            pixel.totals,
            lambda total: rint((y_max - total) / (y_max - y_min) * HEIGHT).cast("int"),
        )
        return transform(y_coords, lambda y: concat_ws(",", pixel.pixel, y))

    polyline = concat_ws(" ", flatten(transform("pixels", to_svg_points)))
    content = format_string(
        _CHART_TEMPLATE, "chart_title", y_max, y_min, "first_ts", "last_ts", polyline
    )
    chart_data = index.join(envelopes, "station_id", "left").fillna(
        "", ["first_ts", "last_ts"]
    )
    return chart_data.select(
        col("chart_file").alias("file_name"), content.alias("content")
    )


def _render_pages(index: DataFrame, title: str, charts_per_page: int) -> DataFrame:
    page_no = col("page_no")
    n_pages = max(1, math.ceil(index.count() / charts_per_page))
    figure = struct(
        "position",
        format_string(_FIGURE_TEMPLATE, "chart_file", "description").alias("markup"),
    )
    figures = index.groupBy(
        integer_divide(col("position") - 1, charts_per_page).alias("page_no")
    ).agg(sort_array(collect_list(figure)).markup.alias("figures"))
    next_link = when(
        page_no + 1 < n_pages,
        format_string(_NEXT_PAGE_TEMPLATE, _page_file_name(page_no + 1)),
    )
    content = format_string(
        _PAGE_TEMPLATE, lit(html.escape(title)), concat_ws("\n", "figures", next_link)
    )
    pages = (
        index.sparkSession.range(n_pages)
        .toDF("page_no")
        .join(figures, "page_no", "left")
    )
    return pages.select(
        _page_file_name(page_no).alias("file_name"), content.alias("content")
    )


def _page_file_name(page_no: Column) -> Column:
    return when(page_no == 0, "index.html").otherwise(
        format_string("index_%s.html", page_no + 1)
    )
