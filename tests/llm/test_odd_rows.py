"""Every corpus job takes odd rows and empty tables."""

from __future__ import annotations

import os

import pytest

from carefeed.llm import (fingerprints, jaccard_join, mixing, packing, personal_data, quality_classifier, quality_rules,
                          secrets, token_counts, toxicity)
from tests.llm.tables import labels, odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]
MARKS = [(1, 1, 0), (3, 0, 1), (5, 1, 0), (6, 0, 1), (7, 1, 1), (8, 0, 0), (None, 1, 0), (5, None, None)]

PER_DOCUMENT = {
    "token counts": lambda docs, marks: token_counts.count_tokens(docs, f"{FOLDER}/byte_bpe_50k.tiktoken"),
    "mix": lambda docs, marks: mixing.mix_plan(docs),
    "classifier": lambda docs, marks: quality_classifier.classify_quality(docs, marks),
    "rules": lambda docs, marks: quality_rules.apply_rules(quality_rules.document_statistics(docs), []),
    "toxicity": lambda docs, marks: toxicity.score_toxicity(docs, marks),
    "near duplicates": lambda docs, marks: jaccard_join.jaccard_groups(docs),
    "secrets": lambda docs, marks: secrets.find_secrets(docs),
    "edits": lambda docs, marks: fingerprints.compare_edits(docs),
    "fingerprints": lambda docs, marks: fingerprints.fingerprint_documents(docs),
    "personal data": lambda docs, marks: personal_data.find_personal_data(docs),
}
FILTERS = {
    "good documents": lambda docs, marks: quality_classifier.keep_good(docs, marks, 0.0),
    "distinct documents": lambda docs, marks: jaccard_join.drop_near_duplicates(docs),
    "redacted documents": lambda docs, marks: secrets.redact(docs),
    "mixed documents": lambda docs, marks: mixing.mix_documents(docs),
}


@pytest.mark.parametrize("job", PER_DOCUMENT)
def test_one_row_per_document(spark, job):
    docs, marks = odd_documents(spark), labels(spark, MARKS)
    got = [r["doc_id"] for r in PER_DOCUMENT[job](docs, marks).collect()]
    assert sorted(got, key=str) == sorted([r["doc_id"] for r in docs.collect()], key=str)
    assert PER_DOCUMENT[job](docs.limit(0), marks.limit(0)).count() == 0


@pytest.mark.parametrize("job", FILTERS)
def test_documents_keep_their_columns(spark, job):
    docs, marks = odd_documents(spark), labels(spark, MARKS)
    out = FILTERS[job](docs, marks)
    assert out.schema.simpleString() == docs.schema.simpleString()
    rows = out.collect()
    assert rows and all(r["finish"] == "kept" and r["row"] == "kept" for r in rows)
    assert FILTERS[job](docs.limit(0), marks.limit(0)).count() == 0


def test_packing_keeps_every_document(spark):
    docs = odd_documents(spark)
    packed = packing.pack_documents(docs, f"{FOLDER}/byte_bpe_50k.json")
    assert packed.where("piece = 0").count() == docs.count()
    assert packing.pack_documents(docs.limit(0), f"{FOLDER}/byte_bpe_50k.json").count() == 0
