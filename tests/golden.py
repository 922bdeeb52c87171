"""A small synthetic bronze dataset whose expected model outputs can be computed by hand."""

from tests.support import commit, pull_request, make_bronze_row

FIRST, SECOND = "2024-02-01", "2024-02-02"

_API = {
    "id": 1,
    "full_name": "acme/api",
    "owner": {"login": "acme"},
    "stargazers_count": 12,
    "language": "Python",
}
_MERGED = {"closed_at": "2024-01-01T13:00:00Z", "merged_at": "2024-01-01T11:01:00Z"}
_GARBLED = {"closed_at": "2024-01-03T02:00:00Z", "merged_at": "garbled"}

TABLES = {
    "raw_repositories": [
        make_bronze_row("acme/api", FIRST, {"id": 1, "stargazers_count": 10}),
        make_bronze_row("acme/api", SECOND, _API),
        make_bronze_row(
            "acme/idle_lib",
            FIRST,
            {"id": 2, "stargazers_count": "many", "language": {"name": "Go"}},
        ),
        make_bronze_row("acme/gone", FIRST, {"id": 3}),
        make_bronze_row("acme/gone", SECOND, {"id": "oops"}),
    ],
    "raw_commits": [
        make_bronze_row(
            "acme/api",
            FIRST,
            commit(
                "a1",
                "ann",
                "2024-01-07T23:30:00Z",
                email="a@example.com",
                message="old",
            ),
        ),
        make_bronze_row(
            "acme/api",
            SECOND,
            commit(
                "a1",
                "ann",
                "2024-01-07T23:30:00Z",
                email="a@example.com",
                message="[ci] é",
            ),
        ),
        make_bronze_row(
            "acme/api",
            FIRST,
            commit(
                "a2",
                "ann",
                "2024-01-08T23:30:00-05:00",
                email="z@example.com",
                message="docs",
            ),
        ),
        make_bronze_row("acme/api", FIRST, commit("a3", None, "soon", login="bob")),
        make_bronze_row(
            "acme/api", FIRST, commit("a4", None, "2024-01-13T00:00:00Z", message="")
        ),
        make_bronze_row(
            "acme/gone", FIRST, commit("a5", "Ann", "2024-01-10T12:00:00Z", message="x")
        ),
        make_bronze_row("acme/api", FIRST, {"commit": {"message": "no sha"}}),
    ],
    "raw_pull_requests": [
        make_bronze_row(
            "acme/api", FIRST, pull_request(10, "open", "ann", "2024-01-01T10:59:00Z")
        ),
        make_bronze_row(
            "acme/api",
            SECOND,
            pull_request(10, "closed", "ann", "2024-01-01T10:59:00Z", **_MERGED),
        ),
        make_bronze_row(
            "acme/api",
            FIRST,
            pull_request(
                11, "closed", "cy", "2024-01-02", closed_at="2024-01-02T05:59:00Z"
            ),
        ),
        make_bronze_row(
            "acme/api",
            FIRST,
            pull_request(12, "closed", None, "2024-01-03T00:00:00Z", **_GARBLED),
        ),
        make_bronze_row(
            "acme/api", FIRST, pull_request(13, "open", "cy", "2024-01-04T00:00:00Z")
        ),
        make_bronze_row(
            "acme/api", FIRST, pull_request(14, "draft", "ann", "2024-01-05T00:00:00Z")
        ),
        make_bronze_row("acme/api", FIRST, pull_request("x", "open")),
    ],
}
