"""Tests for master list updates, contact clustering and fuzzy name matching."""

import random
from collections import Counter

import pytest

from doorknock.operators import components, similarity
from doorknock.operators.master_list import DESCRIPTIVE_COLUMNS, TEXT_COLUMNS
from doorknock.plans import master_list
from doorknock.sources.stored import read_stored_table
from doorknock.sources.tables import read_contacts
from doorknock.workspace import create_settings_table
from tests import brute_force
from tests.brute_force import address_key, phone_key
from tests.support import assert_same_rows, read_table_records, rows


def test_merge_upserts_by_email_and_is_idempotent(spark, data_dir, output):
    contacts = read_table_records(data_dir, "contacts")
    uploaded_rows = brute_force.read_uploaded_rows(data_dir)
    latest_by_email = {
        address_key(row["email"]): row
        for row in uploaded_rows
        if address_key(row["email"])
    }
    expected = []
    for contact in contacts:
        latest = latest_by_email.get(address_key(contact["email"]), {})
        merged = {
            **contact,
            **{name: latest[name] for name in DESCRIPTIVE_COLUMNS if latest.get(name)},
        }
        expected.append(
            (*merged.values(), "unchanged" if merged == contact else "updated")
        )
    existing_keys = {address_key(contact["email"]) for contact in contacts}
    inserts = sorted(
        (row for key, row in latest_by_email.items() if key not in existing_keys),
        key=lambda x: (x["file_id"], x["line_no"]),
    )
    next_row_id = max(contact["row_id"] for contact in contacts) + 1
    expected += [
        (row_id, *map(row.get, TEXT_COLUMNS), "inserted")
        for row_id, row in enumerate(inserts, next_row_id)
    ]

    assert_same_rows(
        rows(master_list.merge_contact_files(spark, data_dir, output=output)), expected
    )
    assert set(
        rows(master_list.merge_contact_files(spark, data_dir, output=output), "action")
    ) == {("unchanged",)}
    assert_same_rows(rows(read_contacts(spark, output)), [row[:-1] for row in expected])
    assert read_stored_table(spark, f"{output}/rows_without_address").count() == sum(
        not address_key(x["email"]) for x in uploaded_rows
    )


def test_mark_sent_contacts_persists_flags_and_preserves_other_columns(
    spark, awkward_data, output
):
    sent_flags = dict(
        rows(
            master_list.mark_sent_contacts(spark, awkward_data, output=output),
            "row_id sent",
        )
    )
    expected = [
        (*row[:-1], sent_flags[row[0]])
        for row in rows(read_contacts(spark, awkward_data))
    ]
    assert rows(read_contacts(spark, output)) == expected
    assert (
        master_list.mark_sent_contacts(spark, awkward_data, output=output)
        .filter("changed")
        .isEmpty()
    )
    assert rows(read_contacts(spark, output)) == expected


def test_clusters_contacts_by_shared_email_or_phone(spark, data_dir):
    contacts = read_table_records(data_dir, "contacts")
    first_id_by_key = {}
    edges = [
        (contact["row_id"], first_id_by_key.setdefault(key, contact["row_id"]))
        for contact in contacts
        for key in (address_key(contact["email"]), phone_key(contact["phone"]))
        if key
    ]
    cluster_ids = brute_force.find_connected_components(
        [contact["row_id"] for contact in contacts], edges
    )
    sizes = Counter(cluster_ids.values())
    clusters = components.cluster_organisations(read_contacts(spark, data_dir))
    assert_same_rows(
        rows(clusters),
        [(row_id, cluster, sizes[cluster]) for row_id, cluster in cluster_ids.items()],
    )


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    random_nodes = random.Random(5).sample(range(-2_000, 0), 1_000)
    edges = [(i, i + 1) for i in range(1_000)] + list(
        zip(random_nodes, random_nodes[1:])
    )
    edges += [(2**50, 5_000 + i) for i in range(1_000)]
    actual = components.connected_components(
        create_settings_table(spark, edges, "a bigint, b bigint")
    )
    assert dict(rows(actual)) == brute_force.find_connected_components(
        [node for edge in edges for node in edge], edges
    )


def test_all_similar_names_are_found(spark, data_dir):
    expected = brute_force.similar_names(read_table_records(data_dir, "contacts"), 0.8)
    assert expected
    assert_same_rows(rows(master_list.similar_names(spark, data_dir)), expected)


@pytest.mark.parametrize(
    ("threshold", "location_sizes"),
    [(0.8, ()), (0.8, (0, 100)), (0.8, (0,) * 4), (0.55, (0,) * 3)],
)
def test_similar_names_match_brute_force_at_any_blocking_key_depth(
    spark, tables, threshold, location_sizes
):
    # Generate synthetic names of 3 to 300 characters, each with a few misspelled variants.
    rng, contacts = random.Random(11), []
    for _ in range(120):
        name = rng.choices(
            "abcdefgé🌱 ", k=rng.choice([3, 5, 7, 12, 20, 30, 45, 70, 120, 300])
        )
        location = rng.choice(["Large"] * 9 + ["Small"])
        for _ in range(5):
            contacts.append(
                {
                    "row_id": rng.getrandbits(60),
                    "org_name": "".join(name),
                    "location": location,
                }
            )
            pos = rng.choice([len(name), rng.randrange(len(name))])
            name[pos : pos + rng.randrange(2)] = rng.choices(
                "xyz", k=1 + len(name) // 25
            )
    tables.add("contacts", contacts)
    actual = similarity.find_similar_names(
        read_contacts(spark, tables.path), threshold, location_sizes
    )
    assert_same_rows(rows(actual), brute_force.similar_names(contacts, threshold))


def test_similar_names_match_brute_force_for_templated_names_in_one_location(
    spark, tables
):
    contacts = [
        {"row_id": i, "org_name": f"Scout Group {i:010b}", "location": "Varnholt"}
        for i in range(400)
    ]
    tables.add("contacts", contacts)
    actual = similarity.find_similar_names(
        read_contacts(spark, tables.path), tile_names=64
    )
    assert_same_rows(rows(actual), brute_force.similar_names(contacts, 0.8))


def test_skewed_key_is_split_into_bounded_tiles_that_join_each_pair_once(spark):
    skewed_df = spark.range(600).selectExpr("id AS row_id", "7L AS key")
    left, right = similarity.tile_skewed_keys(skewed_df, skewed_df, tile_names=128)
    pair_counts = [n for _, n in rows(left.join(right, "key").groupBy("key").count())]
    assert sum(pair_counts) == 600 * 600 and max(pair_counts) < 128 * 128
