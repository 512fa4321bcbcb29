"""What an operator says about a document doesn't depend on the documents around it.
The texts are made up for the tests."""

from __future__ import annotations

import pyarrow as pa

from pareto.llm.line_cleaning import _judge
from pareto.llm.lines import measure_lines
from pareto.llm.words import text_slices

TEXTS = ["Fresh bread and butter", "Read more about bread", "please click ", "here and there", "there is one more", None, "", "Read more\nplain words follow", "a\n\nb", "b b b b b b b", "\nclick here"]


def test_line_verdicts():
    judge = _judge(0.5, True)
    assert judge(pa.array(TEXTS, pa.string())).to_pylist() == [judge(pa.array([t], pa.string())).to_pylist()[0] for t in TEXTS]
    failed = [r["n_failed_lines"] for r in judge(pa.array(TEXTS, pa.string())).to_pylist()]
    assert failed == [0, 1, 0, 0, 0, 0, 0, 1, 0, 1, 1]


def test_line_measures():
    def echoes(texts):
        return [int(e) for _, _, data, bounds in text_slices(pa.array(texts, pa.string())) for e in measure_lines(data, bounds).echoes]

    assert echoes(TEXTS) == [e for t in TEXTS for e in echoes([t])]
