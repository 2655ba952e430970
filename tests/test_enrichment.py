"""Full names from stored profile pages, and the resumable enrichment run."""

from __future__ import annotations

import os
import shutil

from touchline.functions.profile_html import full_name_from_html, full_name_from_page
from touchline.operators import enrichment

# made-up profile page fragments
LABELLED = (
    '<div class="info-table wide">'
    '<span class="info-table__content label">Full name:</span>'
    "<span> Artur <b>Lima</b> D&#39;Reis </span>"
    "</div>"
)


def test_labelled_name_with_nested_tags_and_entities():
    assert full_name_from_html(LABELLED) == "Artur Lima D'Reis"


def test_earlier_label_wins_and_home_country_label_counts():
    both = (
        '<div class="info-table"><span class="info-table__content">Name in home country:</span><span>First</span>'
        '<span class="info-table__content">Full name:</span><span>Second</span></div>'
    )
    assert full_name_from_html(both) == "First"


def test_cases_without_a_name():
    lower = '<div class="info-table"><span class="info-table__content">full name:</span><span>X</span></div>'
    no_sibling = '<div class="info-table"><span class="info-table__content">Full name:</span></div>'
    second_table = '<div class="info-table"></div><div class="info-table">' + LABELLED[len('<div class="info-table wide">'):]
    prefix_class = '<div class="info-tables"><span class="info-table__content">Full name:</span><span>X</span></div>'
    assert full_name_from_html(lower) is None
    assert full_name_from_html(no_sibling) is None
    assert full_name_from_html(second_table) is None
    assert full_name_from_html(prefix_class) is None
    assert full_name_from_page(404, LABELLED) is None
    assert full_name_from_page(200, None) is None


def test_blank_value_gives_empty_text_and_unicode_space_is_stripped():
    blank = '<div class="info-table"><span class="info-table__content">Full name:</span><span>  \t</span></div>'
    assert full_name_from_html(blank) == ""
    spaced = '<div class="info-table"><span class="info-table__content">Full name:</span><span> Ana </span></div>'
    assert full_name_from_html(spaced) == "Ana"


def test_enrichment_is_resumable_and_appends_once(spark, scratch):
    pages = spark.createDataFrame(
        [(1, "u1", 200, LABELLED), (2, "u2", 404, None), (3, "u3", 200, "<p>no table</p>"), (1, "u1", 200, LABELLED)],
        "player_id bigint, url string, status int, html string",
    )
    lookup = os.path.join(scratch, "lookup")
    first = enrichment.enrich_player_full_names(spark, pages, lookup).collect()
    assert sorted(tuple(r) for r in first) == [(1, "Artur Lima D'Reis"), (1, "Artur Lima D'Reis")]
    second = enrichment.enrich_player_full_names(spark, pages, lookup).collect()
    assert second == []
    assert enrichment.read_lookup(spark, lookup).count() == 2
    pending = enrichment.pending_enrichment(pages.select("player_id", "url"), enrichment.read_lookup(spark, lookup))
    assert sorted(r["player_id"] for r in pending.collect()) == [2, 3]


def test_run_stopped_while_its_files_appear_is_completed_by_the_next(spark, scratch):
    # made-up pages: each player has two pages with different names
    pages = spark.createDataFrame(
        [(player, "u", 200, LABELLED.replace("Artur", name)) for player in range(40) for name in ("Ana", "Bo")],
        "player_id bigint, url string, status int, html string",
    ).repartition(6)
    whole, stopped = os.path.join(scratch, "whole"), os.path.join(scratch, "stopped")
    expected = sorted(tuple(r) for r in enrichment.enrich_player_full_names(spark, pages, whole).collect())
    assert len(expected) == 80
    # small results may fit one file, so the lookup that the stop left is written in several
    enrichment.read_lookup(spark, whole).repartition(8, "player_id").write.parquet(os.path.join(scratch, "files"))
    written = sorted(f for f in os.listdir(os.path.join(scratch, "files")) if f.endswith(".parquet"))
    os.makedirs(stopped)
    for name in written[:3]:
        shutil.copy(os.path.join(scratch, "files", name), stopped)
    rest = enrichment.enrich_player_full_names(spark, pages, stopped).count()
    assert 0 < rest < 80
    assert sorted(tuple(r) for r in enrichment.read_lookup(spark, stopped).collect()) == expected


def test_names_of_a_player_are_appended_in_one_file(spark, scratch):
    pages = spark.createDataFrame(
        [(player, "u", 200, LABELLED.replace("Artur", name)) for player in range(40) for name in ("Ana", "Bo")],
        "player_id bigint, url string, status int, html string",
    ).repartition(6)
    lookup = os.path.join(scratch, "one-file")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        enrichment.enrich_player_full_names(spark, pages, lookup)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(lookup).selectExpr("player_id", "input_file_name() as file").distinct().collect()
    assert len({r["file"] for r in stored}) > 1 and len(stored) == 40
