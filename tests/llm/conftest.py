from __future__ import annotations

import pytest

from runwatch.llm.piece_vocabulary import PieceVocabulary
from runwatch.llm.pii import fit_pii_model
from runwatch.llm.pii_examples import synthetic_examples
from tests.llm.corpus import prose


@pytest.fixture(scope="session")
def vocabulary() -> PieceVocabulary:
    return PieceVocabulary()


@pytest.fixture(scope="session")
def pii_model():
    sentences = [f"{prose(9, seed).capitalize()}." for seed in range(300)]
    return fit_pii_model(synthetic_examples(sentences, 6_000))
