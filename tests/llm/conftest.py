import pytest

# Columns that carry the names operators use for themselves.
CLASHING = "id long, digest string, fp long, kept string, copies string, lang_pred string, _digest long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text, lang, source), with extra columns that clash."""

    def build(rows):
        rows = [(*row, *[None] * (4 - len(row)), 1, "x", 2, "no", "many", "zz", 3) for row in rows]
        return spark.createDataFrame(
            rows, f"doc_id long, text string, lang string, source string, {CLASHING}"
        ).repartition(3)

    return build
