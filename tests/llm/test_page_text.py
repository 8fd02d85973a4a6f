"""Main text of pages: exact marginals, formulas, and long pages with unmatched tags."""

import random
import time
from itertools import product
from math import exp

import pytest

from tarmac.llm.page_text import Model, Node, default_model, main_text


@pytest.mark.parametrize("seed", range(20))
def test_marginals_equal_a_sum_over_all_labellings(seed):
    chance = random.Random(seed)
    nodes = [Node(str(at), chance.randrange(at) if at else -1) for at in range(chance.randint(1, 9))]
    odds = {f"<{node.tag}>": chance.uniform(-3, 3) for node in nodes}
    model = Model(odds, chance.uniform(-2, 2), chance.uniform(-2, 2))
    under = {True: 1 / (1 + exp(-model.under_main)), False: 1 / (1 + exp(-model.under_other))}
    total, main = 0.0, [0.0] * len(nodes)
    for labels in product((True, False), repeat=len(nodes)):
        weight = 1.0
        for node, label in zip(nodes, labels):
            weight *= exp(odds[f"<{node.tag}>"]) if label else 1
            if node.parent >= 0:
                weight *= under[labels[node.parent]] if label else 1 - under[labels[node.parent]]
        total += weight
        main = [so_far + weight * label for so_far, label in zip(main, labels)]
    assert model.marginals(nodes) == pytest.approx([share / total for share in main])


@pytest.mark.parametrize(
    "formula, text",
    [
        ("<math><mi>x</mi></math>", "x"),
        ("<math display='block'><mrow><mi>a</mi><mo>=</mo><mspace width='1em'/><mn>2</mn></mrow></math>", "a=2"),
        ("<math><semantics><mi>y</mi><annotation encoding='application/x-tex'>\\y</annotation></semantics></math>", "y"),
    ],
)
def test_formulas_stay_in_their_line(formula, text):
    page = f"<body><article><h1>T</h1><p>Let {formula} be one.</p></article></body>"
    assert main_text(page, default_model()) == f"T\nLet {text} be one."


@pytest.mark.parametrize("unit", ["<b>x</u>", "<b><p>x</p>", "<a ", "<li>x", "<div><li>x</li>", "<td>x</font>", "<div>"])
def test_time_grows_with_the_page_not_its_square(unit):
    start = time.process_time()
    main_text("<body><article><p>" + unit * (1_000_000 // len(unit)), default_model())
    assert time.process_time() - start < 10  # seconds; a search of all open elements takes many minutes
