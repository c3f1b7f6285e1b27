import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, xxhash64

from ledgersift.llm import queries, simhash
from ledgersift.llm.gray_index import GrayIndex, gray_rank
from ledgersift.sources.scratch import save
from tests.comparing import collect_rows, run_sql
from tests.llm.corpora import make_df, random_text, reference_components


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_close_pairs(codes, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(codes, 2)
        if ((codes[a] ^ codes[b]) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_codes(rng):
    """Generate random codes, a dense cluster, and a chain of codes at successive Hamming distances of 4 or 5."""

    def flip_random_bits(code, num_bits):
        return code ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    codes = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(150):
        codes.append(flip_random_bits(codes[-1], rng.choice([4, 4, 4, 5])))
    return sorted(
        {
            0,
            2**63,
            2**64 - 1,
            *codes,
            *(flip_random_bits(centre, rng.randint(1, 5)) for _ in range(400)),
        }
    )


def test_gray_rank_orders_codes_so_that_neighbours_differ_in_one_bit(spark):
    codes_df = (
        spark.range(256)
        .selectExpr("shiftleft(id, 56) AS code")
        .orderBy(gray_rank(col("code")))
    )
    ordered = [code % 2**64 for (code,) in collect_rows(codes_df)]
    assert ordered[0] == 0
    assert {(a ^ b).bit_count() for a, b in zip(ordered, ordered[1:])} == {1}


@pytest.mark.parametrize("distance", [0, 2, 4, 7])
def test_index_connected_components_match_brute_force(distance):
    codes = make_clustered_codes(random.Random(distance))
    size = len(codes)
    labels = GrayIndex(np.array(codes, np.uint64)).components(
        distance, np.arange(1, size + 1), np.full(size, size)
    )
    assert dict(enumerate(labels)) == reference_components(
        range(size), find_close_pairs(dict(enumerate(codes)), distance)
    )


def test_upper_index_levels_prune_nearly_all_pairs(spark):
    ranked_df = (
        spark.range(20_000)
        .select(xxhash64("id").alias("code"))
        .orderBy(gray_rank(col("code")))
    )
    index = GrayIndex(ranked_df.toArrow()["code"].to_numpy().view(np.uint64))
    size = len(index.codes)
    labels = index.components(
        4,
        np.arange(1, size + 1),
        np.full(size, size),
        np.full(size, 0x1FFF << 51, np.uint64),
    )
    assert np.array_equal(labels, np.arange(size))
    codes_pruned = index.pruned * 4 ** np.arange(len(index.pruned))
    assert codes_pruned[3:].sum() > 0.98 * size * (size - 1) / 2
    assert index.pruned.sum() < 40 * size


@pytest.mark.parametrize("codes", [10, 10**12])
def test_permutation_moves_masked_bits_to_front(spark, codes):
    masks = list(simhash.generate_bucket_masks(4, codes))
    code = 0x1234_5678_9ABC_DEF1
    (permuted,) = collect_rows(
        spark.sql(f"SELECT {code}L AS node").selectExpr(
            *map(simhash._permute_bits_sql, masks)
        )
    )
    for mask, result in zip(masks, permuted):
        bits = sorted(
            zip(f"{mask % 2**64:064b}", f"{code:064b}"),
            key=lambda pair: pair[0],
            reverse=True,
        )
        assert f"{result % 2**64:064b}" == "".join(bit for _, bit in bits)


@pytest.mark.parametrize("codes, count", [(10, 5), (10**8, 15), (10**12, 35)])
def test_codes_differing_in_four_bits_share_a_bucket(codes, count):
    masks = list(simhash.generate_bucket_masks(4, codes))
    rng = random.Random(0)
    assert len(masks) == count
    for _ in range(5000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_buckets_spanning_multiple_tiles_preserve_connected_components(
    spark, large_plans
):
    codes = [
        code - (code >> 63 << 64) for code in make_clustered_codes(random.Random(9))
    ]
    saved_codes = save(make_df(spark, [(code,) for code in codes], "node long"))
    edges = collect_rows(simhash.build_hamming_edges(saved_codes, 4, tile_rows=32).rows)
    assert reference_components(codes, edges) == reference_components(
        codes, find_close_pairs(dict(zip(codes, codes)))
    )


def test_query_matches_brute_force(spark, medium_dir):
    fingerprints = {
        doc_id: plain_fingerprint(text)
        for doc_id, text in run_sql(medium_dir, "SELECT doc_id, text FROM documents")
    }
    component_ids = reference_components(fingerprints, find_close_pairs(fingerprints))
    assert (
        len(set(component_ids.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    result = queries.simhash_duplicates(spark, medium_dir)
    assert result.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(collect_rows(result)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]


def test_edge_case_fingerprints_match_reference(spark):
    long_text = random_text(random.Random(2), 70_000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "ÄB c\xa0d",
        "a b c d",
        "a b c d e",
        "x " * 9,
        "a\x1cb\x00",
        long_text,
    ]
    result = make_df(spark, enumerate(texts)).select(
        "doc_id", simhash.fingerprint(col("text"))
    )
    assert {doc_id: code % 2**64 for doc_id, code in collect_rows(result)} == dict(
        enumerate(map(plain_fingerprint, texts))
    )


def test_deduplication_keeps_one_row_per_component(spark, large_plans):
    a, b, c, d, e = (random_text(random.Random(seed), 300) for seed in range(5))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (9, a.upper().replace("Ñ", "ñ")),
        (None, b),
        (None, b),
        (None, c),
    ]
    documents = make_df(
        spark, [*rows, (7, d), (7, e), (1, e), (3, None), (2, ""), (4, " ")]
    )
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    expected = [(5, a), (None, b), (None, c), (7, d), (1, e), (2, "")]
    assert sorted(
        collect_rows(deduplicated_df.select("doc_id", "text")), key=repr
    ) == sorted(expected, key=repr)
