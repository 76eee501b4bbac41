"""Small test corpora. All text is synthetic."""

from tests.helpers import table

DOC_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "the ing sh ed ou wh ly an er ea".split(),
    "de": "sch ung keit ä ü pf tz ein ver ge".split(),
    "ru": "на по ст ов ен ра ко ли то ш".split(),
}
LONG_TEXT = " ".join(f"w{n * n % 9973}" for n in range(250_000))

# Covers nulls in every column; empty, blank and very long text; and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (901, None, "en", "a"),
    (902, "", None, "a"),
    (903, " \t\r\n\v\f", "en", None),
    (None, "a text without an id", "en", "a"),
    (None, None, None, None),
    (904, "one row twice", "en", "a"),
    (904, "one row twice", "en", "a"),
    (905, "one id", "de", "b"),
    (905, "for two texts", "de", "b"),
    (906, "12 + 34 = 46 🧪\xa0\0", "en", "b"),
    (-907, LONG_TEXT, "en", "b"),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "id key node content slot word component leaf domain place identity pos col rest prediction"
    " Score kept keep_id group_size lang_pred epoch n_tokens start length label draw carried1 a.b"
).split()


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) or longer tuples, padding missing fields with nulls."""
    return table(
        spark, [(*row, None, None)[:4] for row in rows], DOC_SCHEMA
    ).repartition(3)


def with_conflicting_columns(df):
    extra_cols = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_cols))


def assert_columns_preserved(rows, *output_cols):
    """Assert that conflicting columns other than ``output_cols`` keep their input values."""
    passthrough_cols = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in output_cols
    ]
    assert {row[name] for row in rows for name in passthrough_cols} == {"mine"}
    assert len({name.lower() for name in rows[0].__fields__}) == len(rows[0])


def generate_text(rng, n_words, lang="en"):
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_labels(spark, rows):
    return table(spark, rows, "doc_id long, label int")


def connected_components(n_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def min_id(ids):
    return min((value for value in ids if value is not None), default=None)
