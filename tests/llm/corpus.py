"""Small test corpora and related helpers. All texts defined here are synthetic."""

import random

from starsieve.sources.inputs import create_small_df
from tests.helpers import to_records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "two words",
    "ÉCOLE İstanbul İ. STRAẞE ΟΔΟΣ. e\u0301. ǅ, 2.5, it's we'll 'S",
    "no\u00a0 break\u2003 space\u3000 and\u0085 more\x1c odd\u200b ones\ufeff here\u180e .",
    "nul\0bytes " * 12,
    "漢字だけの文章です。" * 9 + "🙂 👩‍👩‍👧",
    "<|endoftext|>a <|endoftext|>, b\n\n<|startoftext|> <|ENDOFTEXT|>",
    "tabs\t\t and   runs \n\n\n of space  ",
    "a" * 3000,
    "ab " * 900,
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate words of random letters. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoprstuvé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_documents_df(spark, texts):
    """Create a multi-partition documents DataFrame from texts or (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def read_sample_texts(dataset) -> dict[int, str]:
    """Return a sample dataset's document texts, keyed by doc_id."""
    return {
        row["doc_id"]: row["text"]
        for row in to_records(dataset.query("FROM documents"))
    }


def by_id(rows, key: str = "doc_id") -> dict:
    """Index result rows by the key column, asserting that its values are unique."""
    rows = to_records(rows)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def find_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
