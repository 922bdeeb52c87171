from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from forgelake.llm.token_counts import (
    TokenLedger,
    count_tokens,
    deleted,
    inserted,
    compute_update_delta,
)
from forgelake.sources import folders
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_df,
    prose,
    with_conflicting_columns,
)

GROUPED_DOCS_SCHEMA = "doc_id long, text string, source string, lang string"
TOKEN_COUNTS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_tokens long, n_bytes long"
)


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, f"{tmp_path}/ledger")


def compute_expected_token_counts(rows: list[tuple], tokenizers) -> list[tuple]:
    totals = defaultdict(lambda: np.zeros(3, int))
    for version, definition in tokenizers:
        reference_tokenizer = Tokenizer.from_str(definition)
        for _, text, source, lang in rows:
            ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            totals[source, lang, version] += 1, len(ids), len((text or "").encode())
    return [(*group, *sums.tolist()) for group, sums in totals.items()]


def test_incremental_totals_match_full_recount(
    spark, ledger, word_tokenizer, byte_tokenizer
):
    tokenizers = word_tokenizer, byte_tokenizer

    def make_counts_df(rows):
        return count_tokens(
            with_conflicting_columns(
                make_df(spark, rows, GROUPED_DOCS_SCHEMA), "n_tokens"
            ),
            tokenizers,
        )

    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000)]
    unchanged_rows = [
        *((doc_id, text, "web", None) for doc_id, text in enumerate(texts)),
        *[(None, "twice", None, "en")] * 2,
    ]
    deleted_rows = [(20, prose(1, 40), "gone", "en")]
    before_update = [(21, "draft", "web", "en")]
    after_update = [(21, prose(2, 9), "web", "de")]
    ledger.commit(
        "first", inserted(make_counts_df(unchanged_rows + deleted_rows + before_update))
    )
    ledger.commit(
        "second",
        deleted(make_counts_df(deleted_rows)),
        compute_update_delta(
            make_counts_df(before_update), make_counts_df(after_update)
        ),
    )
    assert sorted_rows(ledger.totals()) == sorted_rows(
        compute_expected_token_counts(unchanged_rows + after_update, tokenizers)
    )


def test_batch_is_counted_exactly_once_after_failed_commit(spark, ledger, monkeypatch):
    delta_df = inserted(
        make_df(
            spark,
            [("web", "en", "v1", 5, 20), ("web", "en", "v1", None, None)],
            TOKEN_COUNTS_SCHEMA,
        )
    )
    assert ledger.commit("first", delta_df)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(folders, "move_into_place", lambda *args: 1 / 0)
        ledger.commit("second", delta_df)
    assert [
        ledger.commit(batch_id, delta_df) for batch_id in ("second", "first", "second")
    ] == [True, False, False]
    assert sorted_rows(ledger.totals()) == [("web", "en", "v1", 4, 10, 40)]


def test_commit_rejects_negative_totals(spark, ledger):
    ledger.commit(
        "first",
        inserted(make_df(spark, [("web", "en", "v1", 5, 20)], TOKEN_COUNTS_SCHEMA)),
    )
    with pytest.raises(Exception, match="never counted for web en v1"):
        ledger.commit(
            "second",
            deleted(make_df(spark, [("web", "en", "v1", 6, 20)], TOKEN_COUNTS_SCHEMA)),
        )
    assert sorted_rows(ledger.totals()) == [("web", "en", "v1", 1, 5, 20)]


def test_rollup_distinguishes_null_group_from_subtotal(spark, ledger):
    ledger.commit(
        "first",
        inserted(
            make_df(
                spark,
                [("web", "en", "v1", 5, 1), ("web", None, "v1", 2, 1)],
                TOKEN_COUNTS_SCHEMA,
            )
        ),
    )
    assert sorted_rows(
        ledger.rollup().select("level", "source", "lang", "n_tokens")
    ) == [
        ("all", None, None, 7),
        ("lang", None, "en", 5),
        ("lang", None, None, 2),
        ("source", "web", None, 7),
        ("source_lang", "web", "en", 5),
        ("source_lang", "web", None, 2),
    ]


def test_empty_batch_is_committed(spark, ledger, word_tokenizer):
    assert ledger.totals().collect() == []
    assert ledger.commit(
        "nothing",
        inserted(
            count_tokens(make_df(spark, [], GROUPED_DOCS_SCHEMA), [word_tokenizer])
        ),
    )
    assert not ledger.commit("nothing")
    assert ledger.totals().collect() == []
