"""The index of similar names against distances of all pairs."""

import random

import numpy as np
import pytest

from examlens.functions.jaro import jaro
from examlens.functions.name_index import BLOCK_NAMES, block_summary, blocks_that_meet, name_blocks, similar_pairs


def made_up_names(rnd, count):
    """Made-up names with typing errors, accents, rare signs and long tails."""
    stems = ["DERECHO", "PSICOLOGÍA", "INGENIERIA CIVIL", "ZOO", "ADMINISTRACION DE EMPRESAS", "AB", "𝔄ÑÑ", "ENFERMERIA"]
    names = set()
    while len(names) < count:
        name = list(rnd.choice(stems))
        for _ in range(rnd.randint(0, 4)):
            at = rnd.randrange(len(name))
            name[at : at + 2] = rnd.choice([name[at : at + 2][::-1], ["X", *name[at : at + 2]], name[at : at + 1], [rnd.choice("AEIOUÁÑ")]])
        names.add("".join(name) + rnd.choice(["", "", " (VIRTUAL)", " Y CIENCIAS DE LA SALUD" * 3]))
    return sorted(names)


@pytest.mark.parametrize("distance", [0.05, 0.25, 0.5])
@pytest.mark.parametrize("floor", [False, True])
def test_same_as_all_pairs(distance, floor):
    names = made_up_names(random.Random(5), 260)
    half = names[::2]
    a, b, away = similar_pairs(half, names, distance, floor)
    got = {(half[i], names[j], d) for i, j, d in zip(a, b, away)}
    exact = {(x, y, round(jaro(x, y, floor), 12)) for x in half for y in names}
    assert got == {p for p in exact if p[2] <= distance}


def test_blocks_keep_every_similar_pair():
    names = made_up_names(random.Random(8), 900)
    blocks = name_blocks(names)
    assert sorted(np.concatenate(blocks)) == list(range(900)) and max(map(len, blocks)) <= BLOCK_NAMES
    summaries = np.array([block_summary([names[i] for i in b]) for b in blocks])
    for distance in (0.05, 0.25):
        meet = set(zip(*(x.tolist() for x in blocks_that_meet(summaries, summaries, distance))))
        assert len(meet) < len(blocks) ** 2
        for i, own in enumerate(blocks):
            for j, other in enumerate(blocks):
                if (i, j) not in meet:
                    assert not len(similar_pairs([names[n] for n in own], [names[n] for n in other], distance)[0])


def test_empty_names():
    assert name_blocks([]) == []
    assert [len(x) for x in similar_pairs(["", "A"], ["", "B"], 0.25)] == [0, 0, 0]
