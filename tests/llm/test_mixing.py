import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from chairside.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    allocate_sainte_lague,
    word_count,
)
from chairside.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import LARGE_DATA_CONFIG, final_plan, create_df

SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_apportionment(votes, total_seats):
    seats = [0] * len(votes)
    for _ in range(total_seats if any(votes) else 0):
        seats[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
            )
        ] += 1
    return seats


def reference_mixing_targets(sizes, weights, budget):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if scale * weights[source] > 2 * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: scale * weights[source] for source in uncapped_sources
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources


def test_word_count_splits_on_ascii_whitespace_only(spark):
    rows = [*EDGE_CASE_ROWS, (1, " a b\x0bc\x1cd\r\n"), (2, generate_text(1, 50_000))]
    counts = documents(spark, rows).select(word_count("text")).collect()
    assert [row[0] for row in counts] == [len(split_words(text)) for _, text in rows]


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    rng = random.Random(0)
    cases = [
        ([53, 24, 23], 7),
        ([5, 5, 5, 5], 6),
        ([0, 0], 3),
        ([1, 3, 9], 0),
        ([1000, *[1] * 30], 100),
    ]
    cases += [
        (rng.choices(range(30), k=rng.randint(1, 12)), rng.randint(1, 300))
        for _ in range(30)
    ]
    rows = [
        (group, *party, total_seats)
        for group, (votes, total_seats) in enumerate(cases)
        for party in enumerate(votes)
    ]
    votes_df = create_df(spark, "region int, party int, votes long, house long", rows)
    allocations = sorted(
        allocate_sainte_lague(votes_df, "region", "party", "votes", "house").collect()
    )
    assert [row.seats for row in allocations] == [
        seats for case in cases for seats in reference_apportionment(*case)
    ]


def test_mix_plan_meets_capped_targets_and_is_deterministic(spark):
    rng = random.Random(1)
    source_names = ["", "Z", "a", "hot", "nothing", "é", None]
    sources = rng.choices(["", "Z", "a", "hot", "é", None], [1, 8, 2, 20, 9, 6], k=600)
    rows = [
        (doc_id, source, rng.randint(0, 400)) for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, "hot", 50),
        (1, "nothing", None),
        (2, "Z", 30_000),
        *[(3, "hot", 100)] * 20,
    ]
    config = MixConfig((3, 1, 2), share=1.5, block_words=10, shard_words=8000)
    df = with_conflicting_columns(create_df(spark, SIZES_SCHEMA, rows), "taken")
    plan_df = plan_mix(df, config)
    assert not re.search("Python|Arrow", final_plan(plan_df))

    sizes, sampled_sizes = Counter(), Counter()
    for row in plan_df.collect():
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert (
            row.taken
            == sum(span.end - span.begin for span in row.spans)
            <= 2 * row.size
        )
        assert all(0 <= span.begin < span.end <= row.size for span in row.spans)
        assert row.copies <= 2 and abs(row.copies * row.size - row.taken) <= row.size
    targets = reference_mixing_targets(
        sizes, dict(zip(source_names, (3, 1, 2) * 3)), 1.5 * sizes.total()
    )
    for row in plan_df.collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
    assert sampled_sizes == pytest.approx(targets, abs=20)

    columns = ("doc_id", "source", "size", "taken")
    with session_settings(spark, LARGE_DATA_CONFIG):
        rerun_rows = (
            plan_mix(create_df(spark, SIZES_SCHEMA, rows[::-1]).repartition(5), config)
            .select(*columns)
            .collect()
        )
    assert len(rerun_rows) == len(rows)
    assert as_multiset(rerun_rows) == as_multiset(plan_df.select(*columns).collect())


def test_resamples_whole_documents_by_source_weight(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 64),
            ["web", "web", "web", None, "spam"][doc_id % 5],
        )
        for doc_id in range(50)
    ]
    df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", rows),
        "size",
        "copies",
    )
    mixed_df = mix_documents(df, MixConfig({"web": 1, None: 9, "absent": 5}, share=0.7))
    assert mixed_df.columns == df.columns
    row_counts = as_multiset(mixed_df.collect())
    assert set(row_counts) <= set(df.collect())
    assert Counter((row[2], count) for row, count in row_counts.items()) == {
        (None, 2): 10,
        ("web", 1): 15,
    }


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert plan_mix(create_df(spark, SIZES_SCHEMA, []), MixConfig((1,))).collect() == []
    for weights in ((), (1, -1), {"web": float("nan")}):
        with pytest.raises(ValueError, match="Weights"):
            MixConfig(weights)
