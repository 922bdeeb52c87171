"""Edge-case test rows for every rule. All names and addresses are fictional, and the JSON is intentionally malformed."""

import json

from tests.support import commit, pull_request, make_bronze_row, utc

EARLY = "2024-03-10T05:30:00"
MIDDLE = "2024-07-01"
CUT = "2024-12-01"
LATE = "2024-12-20T01:02:03.000004"

INVALID_PAYLOADS = [
    "",
    "   ",
    "null",
    "17",
    "[]",
    "[null, 1]",
    '[{"sha": "in-array", "id": 1}]',
    '"just words"',
    '"\\"wrapped twice\\""',
    '{"sha": "cut", "id": 1',
    '{"sha": "tail", "id": 1} and more',
    '{"sha": "brace", "id": 1}]',
    '{"sha": "one", "id": 1},{"sha": "two", "id": 2}',
    '"{\\"sha\\": \\"tail\\", \\"id\\": 1}" x',
    "{'sha': 'quotes', 'id': 1}",
    '{"sha": null, "id": null}',
    '{"sha": {"a": 1}, "id": [1]}',
    '{"sha": ["a"], "id": 5.0}',
    '{"SHA": "case", "ID": 1, "a.b": 1, "a": {"b": 2, "c": {"d": {"e": 3}}}, "": {"": null}}',
    '{"id": 9223372036854775808}',
    '{"id": " 7"}',
    '{"id": "7\\n"}',
]
_INVALID_ROWS = [
    make_bronze_row("odd/junk", MIDDLE, payload) for payload in INVALID_PAYLOADS
]


def _make_repository(repo_id, stars=None, **fields) -> dict:
    return {"id": repo_id, "stargazers_count": stars, **fields}


_REPOSITORIES = [
    make_bronze_row(
        "odd/main", EARLY, _make_repository(901, 5, language="Go", forks_count=2)
    ),
    make_bronze_row("odd/main", MIDDLE, _make_repository(901, 3, language="Zig")),
    make_bronze_row("odd/main", "2024-08-01", _make_repository("broken", 99)),
    make_bronze_row(
        "odd/main",
        CUT,
        _make_repository(901, 0, language="Go", forks_count=1),
        "2024-11-30",
    ),
    make_bronze_row("odd/main", CUT, _make_repository(901, 7, language="Go")),
    make_bronze_row(
        "odd/renamed",
        LATE,
        "\n " + json.dumps(json.dumps(_make_repository("+901", -2, language=""))),
    ),
    make_bronze_row(
        "odd/fork",
        EARLY,
        _make_repository(902, "1.5k", owner="no object", full_name=""),
    ),
    make_bronze_row(
        "odd/fork", LATE, _make_repository(903, 4, description='{"looks": "like JSON"}')
    ),
    make_bronze_row("odd/gone", EARLY, _make_repository(904, 1)),
    make_bronze_row("odd/gone", LATE, {"message": "Not Found"}),
    make_bronze_row("odd/late", LATE, _make_repository(-9223372036854775808, 2**40)),
    make_bronze_row("", MIDDLE, _make_repository(905)),
    make_bronze_row("odd/\U0001f600", MIDDLE, _make_repository(906, 1)),
    make_bronze_row("odd/￮", MIDDLE, _make_repository(906, 2)),
]

_SHARED_COMMIT = commit(
    "shared",
    "Ann Odd",
    "2024-03-10T05:00:00Z",
    email=" Ann@Odd.example ",
    login="annodd",
)
_COMMITS = [
    *[make_bronze_row("odd/main", EARLY, _SHARED_COMMIT)] * 3,
    make_bronze_row(
        "odd/fork", EARLY, json.dumps(json.dumps(_SHARED_COMMIT)), "2024-03-09"
    ),
    make_bronze_row(
        "odd/late", LATE, commit("shared", "Moved Away", "2024-03-11", login="annodd")
    ),
    make_bronze_row(
        "odd/main",
        EARLY,
        commit("SHARED", "ann odd", "2024-03-10T07:00:00Z", email="ann@odd.example"),
    ),
    make_bronze_row(
        "odd/main",
        EARLY,
        commit(
            "rewritten", "Only Before", "2024-02-29T23:59:59.999999Z", message="\r\n\t "
        ),
    ),
    make_bronze_row(
        "odd/main",
        CUT,
        commit(
            "rewritten", "Unknown", "2023-02-29T00:00:00Z", message=["no", "scalar"]
        ),
    ),
    make_bronze_row(
        "odd/gone",
        EARLY,
        commit(
            "orphaned",
            "",
            "1969-12-31T23:59:59Z",
            login="ghost",
            message="\U0001f680\n",
        ),
    ),
    make_bronze_row(
        "odd/late",
        EARLY,
        commit("adopted", 404, "2036-02-07 06:28:16", email="ROOT@host", message=True),
    ),
    make_bronze_row(
        "odd/main",
        MIDDLE,
        commit(
            "s1", "night", "2024-11-03T02:00:00Z", email="root@host", login="annodd"
        ),
    ),
    make_bronze_row(
        "odd/fork",
        MIDDLE,
        commit(
            "s2",
            "night",
            "2024-11-03T04:00:00Z",
            login="annodd",
            parents=["s1", "lost"],
        ),
    ),
    make_bronze_row(
        "odd/fork",
        MIDDLE,
        commit("s3", "night", "2024-11-03T04:00:00Z", login="owl", parents=["s2"]),
    ),
    make_bronze_row(
        "odd/main",
        MIDDLE,
        commit(
            "s4", "night", "2024-11-03T06:00:00.000001Z", login="owl", parents=["s3"]
        ),
    ),
    make_bronze_row(
        "odd/main",
        MIDDLE,
        commit("loop1", "a:b", "2024", parents=["loop2"], email="É@odd.example"),
    ),
    make_bronze_row(
        "odd/main",
        MIDDLE,
        commit(
            "loop2", "odd/main", "12:30:00", parents=["loop1"], email="é@odd.example"
        ),
    ),
    make_bronze_row(
        "odd/main",
        MIDDLE,
        commit("into-loop", "ann@odd.example", parents=["loop1", "lost", "lost"]),
    ),
    make_bronze_row(
        "odd/main", MIDDLE, commit("self", None, login="", parents=["self"])
    ),
    make_bronze_row(
        "odd/main",
        MIDDLE,
        commit("bot", "odd[bot]", "2024-05-05", login="odd[bot]", parents=[None, "s1"]),
    ),
    make_bronze_row(
        "",
        MIDDLE,
        {"sha": "", "commit": "no object", "author": [], "parents": {"sha": "s1"}},
    ),
    make_bronze_row(
        "",
        MIDDLE,
        {
            "sha": 12,
            "commit": {"author": {}},
            "parents": ["s1", {"sha": {}}, {"sha": 13}],
        },
    ),
]

_PULL_REQUESTS = [
    make_bronze_row(
        "odd/main",
        EARLY,
        pull_request(1, "open", "annodd", EARLY, updated_at="2024-03-10"),
    ),
    make_bronze_row(
        "odd/main",
        MIDDLE,
        pull_request(
            "1", "closed", "annodd", EARLY, updated_at=MIDDLE, closed_at=MIDDLE
        ),
    ),
    make_bronze_row(
        "odd/fork",
        CUT,
        pull_request("01", "open", "renamed", EARLY, updated_at="2024-03-11"),
    ),
    make_bronze_row(
        "odd/fork",
        CUT,
        pull_request(1, "OPEN", "renamed", EARLY, updated_at="2024-03-11"),
    ),
    make_bronze_row(
        "odd/main",
        MIDDLE,
        pull_request(
            2, "closed", "owl", "2024-06-03T01:00:00Z", closed_at="2024-06-02T23:30:00Z"
        ),
    ),
    make_bronze_row(
        "odd/main",
        MIDDLE,
        pull_request(3, "closed", "owl", "2024-06-03T01:00:00Z", merged_at="", title=7),
    ),
    make_bronze_row(
        "odd/main",
        LATE,
        pull_request(
            4, "open", "Unknown", None, merged_at=False, merge_commit_sha="shared"
        ),
    ),
    make_bronze_row(
        "odd/main",
        LATE,
        pull_request(
            5, "", "Unknown Author", CUT, merged_at=LATE, merge_commit_sha="SHARED"
        ),
    ),
    make_bronze_row(
        "odd/main",
        LATE,
        pull_request(6, "open", "", "2036-01-01T00:00:00+05:30", merged_at={"at": "x"}),
    ),
    make_bronze_row(
        "odd/gone",
        EARLY,
        pull_request(
            2**63 - 1, None, "night", "1970-01-01", merged_at="2024-01-01 00:00"
        ),
    ),
    make_bronze_row(
        "odd/unknown",
        EARLY,
        pull_request(
            -7, "closed ", None, "2024-01-01", merged_at=MIDDLE, merge_commit_sha="?"
        ),
    ),
]

_COMMITS_PARTITION_DIR = "data/raw/commits/ingestion_date=2025-01-01"
_FILES = {
    f"{_COMMITS_PARTITION_DIR}/odd_main.json": json.dumps(
        [commit("landed"), commit("landed"), None, 3, "text", [1]], indent=2
    ),
    f"{_COMMITS_PARTITION_DIR}/odd_kept.json": "",
    f"{_COMMITS_PARTITION_DIR}/_odd_hidden.json": '{"sha": "hidden"}',
    f"{_COMMITS_PARTITION_DIR}/.json": '{"sha": "nameless"}',
    f"{_COMMITS_PARTITION_DIR}/odd_a b:c%41[1]{{x}}é+.json.json": '{"sha": "é"}',
    f"{_COMMITS_PARTITION_DIR}/{'long_' * 60}.json": '{"sha": "long"}',
    f"{_COMMITS_PARTITION_DIR}/odd_two.json": "{} {}",
    f"{_COMMITS_PARTITION_DIR}/odd_none.json": "[]",
    f"{_COMMITS_PARTITION_DIR}/odd_null.json": "null",
    f"{_COMMITS_PARTITION_DIR}/odd_upper.JSON": "{}",
    f"{_COMMITS_PARTITION_DIR}/deeper/odd_main.json": "{}",
    "data/raw/commits/ingestion_date=2025-02-30/odd_main.json": '{"sha": "no such day"}',
    "data/raw/pull_requests/ingestion_date=2025-1-1/odd_main.json": '[{"id": "8"}, {"id": 8.5}]',
    "data/raw/repositories/../odd_dots.json": '{"id": 907}',
    "data/raw/commits/odd_shallow.json": "{}",
    "data/raw/Commits/manual/odd_main.json": "{}",
    "notes.txt": "héllo",
}

_RESPONSES = [
    ("commits", "odd/main", "2025-01-01T00:00:00", 200, json.dumps([commit("first")])),
    (
        "commits",
        "odd_main",
        "2025-01-01T23:59:59",
        200,
        json.dumps([commit("second"), commit("third")]),
    ),
    ("commits", "odd/main", "2025-01-01T23:59:59", 399, json.dumps([commit("tied")])),
    ("commits", "odd/kept", "2025-01-01T12:00:00", 400, "[]"),
    ("commits", "odd/kept", "2025-01-01T13:00:00", 200, "[] trailing"),
    ("commits", "odd/kept", "2025-01-01T14:00:00", 200, ""),
    ("commits", "odd/kept", "2025-01-01T15:00:00", 200, None),
    ("Commits", "odd/kept", "2025-01-01T16:00:00", 200, "[]"),
    ("repositories", "/../odd:%2E ", "2025-01-02T00:00:00", 200, '{"id": 908}'),
    ("pull_requests", "", "2025-01-02T00:00:00", 200, "null"),
]

TABLES = {
    "raw_repositories": _REPOSITORIES + _INVALID_ROWS,
    "raw_commits": _COMMITS + _INVALID_ROWS,
    "raw_pull_requests": _PULL_REQUESTS + _INVALID_ROWS,
    "tracked_repositories": [
        (name,)
        for name in ("odd/main", "odd/main", "odd_main", "", "a/b/c", "x.j.jsonson/y")
    ],
    "landing_files": [(path, utc("2025-01-01"), body) for path, body in _FILES.items()],
    "api_responses": [
        (9_000_000 + i, entity, repo_name, utc(timestamp), status, body)
        for i, (entity, repo_name, timestamp, status, body) in enumerate(_RESPONSES)
    ],
}
