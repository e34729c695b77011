"""Each query against its reference SQL run by DuckDB over the same tables."""

import pytest
from reviewpulse.plans import reviews as PR


def test_stop_word_text_is_sparks_list(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert PR.ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
