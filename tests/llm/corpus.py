"""Small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

from barsmith.session import create_literal_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = (
    "ba be bo da di du fa fé ka ki lo lü ma mi no ña pa po ra ri sa so ta tu".split()
)
STOP_WORDS = "the of and to with that".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n\n\n\n",
    "one",
    "One TWO three",
    "one two three",
    "É é İ ß ǅ no break wide　space nul\x00byte line separator",
    "😀 " * 60,
    "a" * 500,
    "to be\r\nor not\r\nto be\r\n" * 9,
)


def words(seed: object, count: int) -> list[str]:
    rng = Random(str(seed))
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed: object, n_words: int, words_per_line: int = 12) -> str:
    tokens = words(seed, n_words)
    starts = range(0, n_words, words_per_line)
    return "\n".join(
        " ".join(tokens[start : start + words_per_line]) for start in starts
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    rng, tokens = Random(str(seed)), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_document_rows(texts) -> list[tuple]:
    """Assign increasing IDs to the texts and return the rows in shuffled order."""
    rows = [(7 * index - 20, text) for index, text in enumerate(texts)]
    Random(0).shuffle(rows)
    return rows


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
