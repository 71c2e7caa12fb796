"""Small documents with odd rows, made up for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"

PROSE = ("the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near "
         "the river where boats drift slowly past green fields and small houses with red roofs in warm light "
         "until evening comes and lamps are lit along every narrow street of the quiet town beneath the hills")

ODD = [
    (1, PROSE, "en", "a", 10, "x", None),
    (2, None, None, None, None, None, None),
    (3, "", "en", "a", 0, "x", None),
    (4, " \t\n\x0b\x0c\r ", "en", None, 7, "x", None),
    (5, "one", "en", "a", 3, None, None),
    (6, "go go go go go " * 40, "en", "b", None, None, None),
    (7, PROSE, "en", "b", 10, None, None),
    (7, PROSE, "en", "b", 10, None, None),
    (8, "é 😀 x y | ## $5 <b>\nline\nline\n \nline", "fr", "b", None, None, None),
    (9, (PROSE + "\n") * 400, "en", "a", None, None, None),
    (10, PROSE.upper() + " ###", "en", "a", None, None, None),
]


def odd_documents(spark):
    return spark.createDataFrame(ODD, SCHEMA)
