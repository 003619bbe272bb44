import pytest

# Invented texts: missing, empty, blank, tied, repeated and very long ones, over two small languages.
ENGLISH = "the cat sat on the mat and then it went out of the house with the dog"
GERMAN = "der hund lief durch den garten und die katze blieb auf dem sofa mit der maus"
ODD = [
    (0, None, "en", "a"), (1, "", None, None), (2, " \t\n", "en", "a"), (3, ENGLISH, "en", "a"),
    (4, ENGLISH, "en", None), (5, GERMAN, "de", "b"), (5, GERMAN, "de", "b"), (6, ENGLISH.upper() + "!", "en", "a"),
    (7, "12 34, 56!", "en", "a"), (8, "Größe — “K”  naïve\x0bx", "de", "b"), (9, (ENGLISH + " ") * 800, "en", "a"),
    (10, "x" * 70_000, None, "c"), (11, "it's 'll 7a1b <|endoftext|> end", "en", "c"), (None, GERMAN + " heute", "de", "b"),
]
SCHEMA = ("doc_id long, text string, lang string, source string, offset int, row string, pos int, digest string, "
          "surplus int, word string, rate double")


@pytest.fixture
def documents(spark):
    """Makes a document table, with columns whose names the operators also use inside."""
    return lambda rows: spark.createDataFrame([(*r, 7, "r", 8, "d", 9, "w", 0.5) for r in rows], SCHEMA)


@pytest.fixture
def odd(documents):
    return documents(ODD)
