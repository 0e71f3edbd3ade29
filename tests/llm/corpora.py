"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

from tests.support import create_df

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "two words"),
    (None, "no id here"),
    (None, None),
]

# Temporary column names used internally by the operators.
INTERNAL_COLUMN_NAMES = [
    "row",
    "doc",
    "text_hash",
    "node",
    "start",
    "lot",
    "shard",
    "found",
    "matches",
    "kept",
    "a.b",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed, num_words):
    """Generate random text from a vocabulary large enough to avoid accidental duplicate phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstuñé", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def replace_words(text, seed, num_edits):
    """Return `text` with `num_edits` random word replacements."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, rows):
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df, *extra_names):
    """Add a column for each internal name and each of `extra_names`, with the column name as its value."""
    return df.selectExpr(
        "*",
        *[f"'{name}' AS `{name}`" for name in (*INTERNAL_COLUMN_NAMES, *extra_names)],
    )


def as_multiset(rows):
    return Counter(map(tuple, rows))


def brute_force_components(ids, is_linked):
    """Return (ID, smallest ID in its connected component, degree) per node, given an edge predicate on indices."""
    nodes = range(len(ids))
    adjacency = [
        [other for other in nodes if other != node and is_linked(node, other)]
        for node in nodes
    ]
    result = []
    for node in nodes:
        visited, frontier = {node}, [node]
        while frontier:
            unvisited = set(adjacency[frontier.pop()]) - visited
            visited |= unvisited
            frontier += unvisited
        min_id = min((ids[i] for i in visited if ids[i] is not None), default=None)
        result.append((ids[node], min_id, len(adjacency[node])))
    return result
