"""Models are measured on rows that they did not learn from. Generated organisations are made up for the tests."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from doorknock.learning import categories, linkage
from doorknock.operators.similarity import match_by_edit_distance
from doorknock.workspace import materialize, create_settings_table
from tests.brute_force import address_key
from tests.support import assert_same_rows, at, item, rows


def random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)
    ).title()


def build_linkage_features(
    spark, listing_rows: list[tuple], contact_rows: list[tuple]
) -> tuple:
    """Build sightings and contacts from (name, address, phone, website, location) rows, with IDs in input order."""
    schema = "row_id bigint, org_name string, address string, phone string, website string, location string"
    listings, contacts = (
        create_settings_table(spark, [(i, *row) for i, row in enumerate(data)], schema)
        for data in (listing_rows, contact_rows)
    )
    listings = listings.selectExpr(
        "*", "row_id AS search_id", "timestamp(row_id % 7) AS captured_at"
    )
    sightings = linkage.normalise_listings(listings.drop("location"), listings)
    return materialize(sightings), materialize(linkage.normalise_contacts(contacts))


def brute_force_candidates(
    contact: dict, sightings: list[dict], similar_pairs: set[tuple]
) -> list[tuple]:
    """Return a contact's candidates and match features by comparing every blocking key against every sighting."""

    def find_matching_sightings(record: dict, fields: tuple) -> list[dict]:
        return [
            row
            for row in sightings
            if all(record[f] is not None and record[f] == row[f] for f in fields)
        ]

    def match_blocking_keys(record: dict, blocking_keys: tuple) -> list[dict]:
        return [
            {
                "fields": fields,
                "org_id": max((row["captured_at"], row["org_id"]) for row in block)[1],
                "sole": len({row["org_id"] for row in block}) == 1,
                "site": "site" in fields,
                "one_body": "name" in fields
                and ("site" in fields or "phone" in fields),
                "typed": record is contact,
            }
            for fields in blocking_keys
            if (block := find_matching_sightings(record, fields))
        ]

    def get_latest(org_id: int, field: str) -> str | None:
        values = [
            (row["captured_at"], row[field])
            for row in sightings
            if row["org_id"] == org_id and row[field]
        ]
        return max(values)[1] if values else None

    initial_hits = match_blocking_keys(contact, linkage.BLOCKING_KEYS)
    ambiguous_name_sets = [
        {row["name"] for row in find_matching_sightings(contact, hit["fields"])}
        for hit in initial_hits
        if not hit["sole"]
    ]
    name = contact["name"]
    corrected_names = {
        known
        for names in ambiguous_name_sets
        if name not in names
        for known in names
        if (name, known) in similar_pairs
    }
    variants = (
        [contact, *(contact | {"name": known} for known in corrected_names)]
        if ambiguous_name_sets
        else []
    )
    refined_hits = [
        hit
        for variant in variants
        for hit in match_blocking_keys(variant, linkage.REFINED_BLOCKING_KEYS)
    ]
    resolved_site_flags = {
        hit["site"] for hit in refined_hits if hit["sole"] and hit["one_body"]
    }
    hits_by_org = defaultdict(list)
    for hit in initial_hits + refined_hits:
        if hit["sole"] or (hit["one_body"] and hit["site"] not in resolved_site_flags):
            hits_by_org[hit["org_id"]].append(hit)

    candidates = []
    for org_id, hits in hits_by_org.items():
        unique_exact_hits = [hit for hit in hits if hit["sole"] and hit["typed"]]
        has_name_match = any("name" in hit["fields"] and hit["typed"] for hit in hits)
        has_site_match = any(
            hit["site"] for hit in (hits if has_name_match else unique_exact_hits)
        )
        sites = {contact["site"], get_latest(org_id, "site")} - {None}
        same_website = True if has_site_match else False if len(sites) == 2 else None
        features = (
            same_website,
            not all(hit["site"] for hit in hits),
            float(all(hit["site"] for hit in unique_exact_hits)),
        )
        candidates.append(
            (
                contact["row_id"],
                get_latest(org_id, "org_name") or "",
                get_latest(org_id, "address") or "",
                *features,
            )
        )
    return candidates


@pytest.mark.parametrize(
    "listed, typed, n_expected",
    [
        ({"phone": "string(100000000 + id)", "website": "id || '.example'"}, {}, 600),
        ({"address": "id || ' Mill Road'"}, {"address": "id || ' Kiln Lane'"}, 0),
        (
            {"org_name": "'Club ' || md5(string(id))", "phone": "'0111222333'"},
            {"org_name": "org_name || 's'"},
            600,
        ),
    ],
)
def test_candidate_count_stays_linear_with_shared_names_or_phones(
    spark, listed, typed, n_expected
):
    values = {
        "row_id": "id",
        "org_name": "'Community Centre'",
        "search_id": "1L",
        "captured_at": "timestamp(0)",
    }
    values |= (
        dict.fromkeys(("address", "phone", "website", "location"), "string(NULL)")
        | listed
    )
    records = spark.range(600).withColumns(
        {name: expr(value) for name, value in values.items()}
    )
    sightings = materialize(
        linkage.normalise_listings(records.drop("location"), records.limit(1))
    )
    contacts = linkage.normalise_contacts(
        records.withColumns({name: expr(value) for name, value in typed.items()})
    )
    candidates = linkage.find_candidates(sightings, materialize(contacts))
    assert (
        rows(candidates, "row_id org_name")
        == rows(records, "row_id org_name")[:n_expected]
    )


def test_contacts_matching_only_on_street_are_not_materialized(spark, monkeypatch):
    rng = random.Random(6)
    records = [
        (
            f"{random_word(rng)} {random_word(rng)}",
            f"{i % 5} Mill Road",
            None,
            None,
            "Varnholt",
        )
        for i in range(3000)
    ]
    mistyped = [(name[:2] + name[3:-1], *rest) for name, *rest in records[:20]]
    sightings, contacts = build_linkage_features(
        spark, records[:20], mistyped + records[20:]
    )
    written_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        written_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    candidates = rows(linkage.find_candidates(sightings, contacts), "row_id org_name")
    assert candidates == [(i, record[0]) for i, record in enumerate(records[:20])]
    assert sum(written_counts) < len(records) / 10


def test_repeated_listings_are_deduplicated_keeping_latest_timestamp(spark):
    listing_rows = [
        ("Oak Choir", "12 Mill Road", None, None, town)
        for town in ["Varnholt"] * 5 + ["Quillmere"]
    ]
    sightings, _ = build_linkage_features(spark, listing_rows, [])
    assert rows(sightings.selectExpr("town", "bigint(captured_at)")) == [
        ("quillmere", 5),
        ("varnholt", 4),
    ]


@pytest.mark.parametrize("options", [{}, {"few_holders": 3}])
def test_candidates_match_brute_force(spark, options):
    rng = random.Random(7)
    stems = [random_word(rng) for _ in range(60)]

    def make_record() -> tuple:
        stem, phone, site = (int(n * rng.random() ** 2) for n in (len(stems), 150, 150))
        name = f"{stems[stem]}{rng.choice(['', '', 's'])} {rng.choice(['Chess Club', 'Choir'])}"
        town = rng.choice(["Varnholt", "Quillmere", "Dibowick"])
        return (
            name,
            f"{rng.randrange(20)} Mill Road",
            f"0{phone:09d}",
            f"s{site}.example",
            town,
        )

    def add_noise(values: tuple) -> tuple:
        return tuple(
            rng.choice([original] * 5 + [other, None])
            for original, other in zip(values, make_record())
        )

    def add_typo(name: str | None, *rest: str | None) -> tuple:
        pos = rng.randrange(35)
        return name and name[:pos] + name[pos + 1 :], *rest

    organisations = [make_record() for _ in range(120)]
    listing_rows = [add_noise(rng.choice(organisations)) for _ in range(220)]
    contact_rows = [add_typo(*add_noise(rng.choice(organisations))) for _ in range(900)]
    sightings, contacts = build_linkage_features(spark, listing_rows, contact_rows)
    name_pairs = contacts.select("name").crossJoin(
        sightings.selectExpr("name AS known")
    )
    similar_pairs = set(rows(name_pairs.filter("levenshtein(name, known) <= 2")))
    sighting_rows = sightings.toArrow().to_pylist()
    expected = [
        row
        for contact in contacts.toArrow().to_pylist()
        for row in brute_force_candidates(contact, sighting_rows, similar_pairs)
    ]
    candidates = linkage.find_candidates(sightings, contacts, **options)
    columns = (
        "row_id org_name address same_website found_without_website has_look_alike"
    )
    assert len(expected) > len(contact_rows)
    assert_same_rows(rows(candidates, columns), expected)


def test_match_by_edit_distance_finds_all_pairs_per_join_key(spark):
    rng = random.Random(5)
    names = {
        (rng.randrange(2), "".join(rng.choices("abé", k=rng.randint(1, 12))))
        for _ in range(700)
    }
    input_df, known_df = (
        create_settings_table(spark, sorted(names)[i::2], "key bigint, name string")
        for i in (0, 1)
    )
    expected = input_df.join(known_df.toDF("key", "known_name"), "key").filter(
        "levenshtein(name, known_name) <= 2"
    )
    assert rows(
        match_by_edit_distance(input_df, known_df, max_edits=2, tile_names=32)
    ) == rows(expected)
