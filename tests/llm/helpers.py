"""Rows that the corpus tests build; all texts are made up."""

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, start=0):
    """A documents table with the given texts, numbered from ``start``."""
    rows = [(start + i, text, "en", "s", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def folder(path, **tables):
    """Write tables to a folder as the queries read them."""
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)
