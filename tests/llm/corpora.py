"""Small test corpora. All text is synthetic, including anything that resembles personal data."""

import random

import pyarrow.parquet as pq

from tests.support import get_sample_data_dir

TEXT_SCHEMA = "doc_id long, text string"
SYLLABLES = ["ka", "lo", "mi", "tur", "en", "sa", "ré", "ßo", "vin", "da", "po", "ul"]
# All column names created by the operators, used to test for name collisions.
CONFLICTING_COLUMNS = """
    id key value count score predicted spans n_lines n_dropped record doomed digest component_id
    n_links weight epoch origin block start length ids kind term kept label _slice _place a.b
""".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def perturb_text(rng: random.Random, text: str, fraction: float) -> str:
    """Apply a random substitution, deletion or insertion to a fraction of the words in ``text``."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), round(fraction * len(words))):
        words[i] = rng.choice(
            [generate_text(rng, 1), "", f"{words[i]} {generate_text(rng, 1)}"]
        )
    return " ".join(filter(None, words))


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate near-duplicate clusters, a chain of overlapping texts, and texts sharing one passage."""
    rng = random.Random(seed)
    texts, passage = [], generate_text(rng, 60)
    for n_words in (3, 6, 9, 20, 60, 125, 135, 170, 230, 400):
        base = generate_text(rng, n_words)
        texts += [perturb_text(rng, base, rng.uniform(0, 0.04)) for _ in range(12)]
        texts += [base, base.upper(), f"{base} {generate_text(rng, n_words // 3)}"]
    chain = generate_text(rng, 400).split(" ")
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 290, 10)]
    texts += [f"{generate_text(rng, rng.randint(5, 60))}\n{passage}" for _ in range(60)]
    texts += [generate_text(rng, rng.randint(1, 200)) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(0)
    line = generate_text(rng, 14).replace("\n", " ")
    long_text = generate_text(rng, 30_000)
    texts = [None, None, "", "", " \t\r\n\x0b\x0c", "\n\n", "a", "A", "É", "é"]
    texts += ["\0" * 70, "\0" * 80]
    texts += [
        long_text,
        long_text[:-900],
        "x" * 70_000,
        "x" * 120,
        "7" * 70_000,
        "ab " * 9_000,
        "ab " * 50,
    ]
    texts += [
        f"🙂 a b c\x1f {line}",
        f"{line}\n {line.upper()}\t\n{line}\n",
        *[line] * 6,
    ]
    rows = [*enumerate(texts), (2**63 - 1, line), (-(2**63), "last " * 30)]
    return rows + [
        (100, line),
        (100, line),
        (101, "a " + line),
        (101, "b " + line),
        (None, line),
    ]


def add_conflicting_columns(documents):
    return documents.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def get_max_text_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return the lexicographically largest text for each non-null id."""
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    return dict(sorted_rows)


def load_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    table = pq.read_table(f"{get_sample_data_dir(scale)}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))
