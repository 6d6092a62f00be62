from itertools import product

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from threadscope.functions.stemming import get_surface_prefix, stem
from threadscope.plans import sql

# Words and stems from the published description of the algorithm and its sample vocabulary.
KNOWN_STEMS = """
    consigned:consign consignment:consign consistency:consist consistently:consist consolation:consol
    consolatory:consolatori consolidating:consolid consolingly:consol conspicuously:conspicu conspiracy:conspiraci
    conspirators:conspir constable:constabl constancy:constanc knackeries:knackeri knaves:knave kneeling:kneel
    knees:knee knell:knell knightly:knight knitting:knit knives:knive knocker:knocker ties:tie cries:cri gas:gas
    this:this gaps:gap kiwis:kiwi luxuriated:luxuri hopping:hop hoping:hope cry:cri by:by say:say agreed:agre
    feed:feed generously:generous generate:generat communism:communism skies:sky dying:die news:news
    proceeds:proceed innings:inning only:onli controlling:control yearly:year
""".split()

ROOTS = "a b y ay hop tr gener commun arsen vaccin possi lo analo contro ful sk d ear é 5".split()
ENDINGS = [
    "",
    *"""s es ies ied sses us e ed eed ing ying ly edly y yy l ll at bl iz pp tional ational ation ization izer ator ency
    ancy ably bly bility ently alism ality ally fulness ously iveness ivity gy fully lessly alize icate icity ical ness
    ative ance er ible ement ment ism ion sion""".split(),
]
WORDS = sorted({"".join(parts) for parts in product(ROOTS, ENDINGS, ENDINGS)})


@pytest.mark.parametrize("pair", KNOWN_STEMS)
def test_known_stems(pair):
    word, expected = pair.split(":")
    assert stem(word) == expected


def test_stemmer_matches_reference_sql():
    with duckdb.connect() as connection:
        connection.register("texts", pa.table({"doc": WORDS, "text": WORDS}))
        expected = dict(
            connection.execute(
                sql.expand_template("WITH {{stems}} SELECT word, stem FROM tokens")
            ).fetchall()
        )
    assert [word for word in WORDS if stem(word) != expected[word]] == []


def test_inflected_words_start_with_surface_prefix():
    assert [
        word for word in WORDS if not word.startswith(get_surface_prefix(stem(word)))
    ] == []


@given(st.text("abdegilnsty", min_size=1, max_size=9))
def test_arbitrary_words_start_with_non_empty_surface_prefix(word):
    prefix = get_surface_prefix(stem(word))
    assert prefix and word.startswith(prefix)
