import os

import pytest

# Spark's Python workers import the library too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

WORDS = "the river runs past old stone houses where children wait for boats that bring bread salt and news from far away towns".split()
PASSAGE = " ".join(WORDS)


@pytest.fixture()
def documents(spark):
    """Documents with the columns of the corpus and some whose names operators use for themselves."""
    def make(*texts, ids=None):
        rows = [(k if ids is None else ids[k], text, "en", True, 7) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept boolean, group_size long")
    return make
