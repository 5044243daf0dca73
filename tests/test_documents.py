"""Test fetching and ingesting JSON game documents. All response bodies and URLs are synthetic."""

import logging
from pathlib import Path

import pytest
from lateclock.plans.ingest.documents import (
    fetch_outcomes,
    ingest_json_responses,
    sync_fetched_games,
)
from lateclock.plans.ingest.download import fetch_games, select_games_to_fetch
from lateclock.sources.batch_log import BatchLog
from lateclock.sources.fetching import Service, http_get
from lateclock.sources.inputs import FEED_RESPONSES, GAME_LISTING, LANDED_PLAYS
from lateclock.sources.responses import FAILED_RESPONSES, assess_responses
from tests.builders import (
    add_rows,
    document,
    read_tree_files,
    make_df,
    game_id,
    listed,
    response,
)
from tests.support import assert_rows_equal

SINGLE_PLAY_DOCUMENT = document({"period": 1})


def test_valid_response_requires_well_formed_json_with_plays_array(spark):
    play_counts = {
        SINGLE_PLAY_DOCUMENT: 1,
        f" {SINGLE_PLAY_DOCUMENT}\n": 1,
        document(): 0,
        document({}, None, 7, "text", [1]): 5,
        SINGLE_PLAY_DOCUMENT[:-1]: None,
        SINGLE_PLAY_DOCUMENT + "}": None,
        SINGLE_PLAY_DOCUMENT + SINGLE_PLAY_DOCUMENT: None,
        SINGLE_PLAY_DOCUMENT + ',"x":1': None,
        SINGLE_PLAY_DOCUMENT + ',"whole":true} <html>': None,
        SINGLE_PLAY_DOCUMENT + '],"x":[1': None,
        SINGLE_PLAY_DOCUMENT + "]} <html>": None,
        f"{SINGLE_PLAY_DOCUMENT},{SINGLE_PLAY_DOCUMENT}": None,
        SINGLE_PLAY_DOCUMENT.replace('"', "'"): None,
        f"[{SINGLE_PLAY_DOCUMENT}]": None,
        '{"game": {"actions": {}}}': None,
        '{"game": {"actions": "[]"}}': None,
        '{"game": {"actions": null}}': None,
        '{"game": {"actions": [{}]}, "meta": {': None,
        "<html>busy</html>": None,
        "": None,
        None: None,
    }
    responses_df = make_df(
        spark, FEED_RESPONSES, (response(*pair) for pair in enumerate(play_counts))
    )
    assert_rows_equal(
        assess_responses(responses_df)["response_id", "n_plays"],
        enumerate(play_counts.values()),
    )


def test_ingests_first_non_empty_document_and_quarantines_failures(
    spark, data_dir, output, caplog
):
    text = 'Żuk "hook"\n' * 2000
    valid_body = document(
        {
            "actionNumber": "5",
            "period": 1.0,
            "teamId": 1610612737.0,
            "description": text,
            "x": {},
        },
        {"actionNumber": 4, "period": " 1 ", "scoreHome": 2, "isFieldGoal": "1.0"},
    )
    responses = [
        response(1, SINGLE_PLAY_DOCUMENT, http_status=None),
        response(2, document()),
        response(3, valid_body),
        response(4, SINGLE_PLAY_DOCUMENT),
        response(5, "{", game_id=game_id(2)),
        response(6, SINGLE_PLAY_DOCUMENT, game_id=game_id(2), attempt=6),
    ]
    add_rows(data_dir, FEED_RESPONSES, responses)
    for _ in range(2):
        with caplog.at_level(logging.WARNING, "lateclock"):
            plays_df = ingest_json_responses(spark, data_dir, output)
        assert_rows_equal(
            plays_df[
                "play_no", "team_id", "is_field_goal", "score_home_ff", "description"
            ],
            [(1, 1610612737, 0, 2, text), (2, None, 1, 2, None)],
        )
        assert_rows_equal(
            BatchLog(spark, output).read(FAILED_RESPONSES)["response_id", "failure"],
            [(1, "http_error"), (5, "malformed_body"), (6, "too_many_attempts")],
        )
    assert (
        f"game {game_id(2)} of season 2020 skipped after 2 failed attempts"
        in caplog.messages
    )


def test_response_ingestion_is_idempotent(spark, data_dir, output):
    add_rows(
        data_dir,
        FEED_RESPONSES,
        [response(1, None), response(2, SINGLE_PLAY_DOCUMENT, season=1999)],
    )
    assert ingest_json_responses(spark, data_dir, output).count() == 1
    files_before = read_tree_files(output)
    assert ingest_json_responses(spark, data_dir, output).count() == 1
    assert read_tree_files(output) == files_before


@pytest.fixture
def fetched_twice(data_dir):
    """Games 1-3 have a short document, then a longer one. Game 4 failed; 5 and 6 are unlisted."""
    seasons = {1: 2019, 2: 2020, 3: 2021, 4: 2021, 5: 2021, 6: 2021}
    responses = [
        response(10 * game + n, None if game in (4, 6) else document(*[{}] * n))
        | {"game_id": game_id(game), "season": season}
        for game, season in seasons.items()
        for n in (1, 2)
    ]
    add_rows(data_dir, FEED_RESPONSES, responses)
    add_rows(
        data_dir, GAME_LISTING, [listed(game_id(g), seasons[g]) for g in (1, 2, 3, 4)]
    )
    return data_dir


def test_fetch_retries_only_failed_games(spark, data_dir, tmp_path, caplog):
    valid_body = SINGLE_PLAY_DOCUMENT
    empty_body = document()
    mock_responses = {
        game_id(1): [(200, valid_body)] * 2,
        game_id(2): [(None, None), (200, "<html>"), (200, valid_body)],
        game_id(3): [(200, empty_body)],
        game_id(4): [(503, None)] * 5,
    }

    def mock_get(url: str) -> tuple:
        with open(url, "a") as counter_file:
            previous_attempts = counter_file.tell()
            counter_file.write("|")
        return mock_responses[Path(url).name][previous_attempts]

    config = Service(
        f"{tmp_path}/{{game_id}}",
        connections=2,
        pause_seconds=0,
        backoff=0,
        get=mock_get,
    )
    games_df = select_games_to_fetch(
        make_df(spark, GAME_LISTING, map(listed, mock_responses))
    )
    responses_dir = FEED_RESPONSES.path(data_dir)
    with caplog.at_level(logging.WARNING, "lateclock"):
        assert fetch_games(games_df, config, responses_dir) == 3
    assert caplog.messages[:-1] == [
        f"game {game_id(4)} of season 2020 got no sound answer"
    ]
    assert (
        fetch_games(
            games_df.filter(games_df.game_id == game_id(1)), config, responses_dir
        )
        == 1
    )

    assert_rows_equal(
        fetch_outcomes(spark, data_dir)[
            "game_id", "outcome", "n_responses", "n_failed"
        ],
        [
            (game_id(1), "fetched", 2, 0),
            (game_id(2), "fetched", 3, 2),
            (game_id(3), "empty", 1, 0),
            (game_id(4), "skipped", 5, 5),
        ],
    )
    responses = FEED_RESPONSES.read(spark, data_dir).orderBy("response_id").collect()
    assert len({row.response_id for row in responses}) == len(responses)
    assert [row.attempt for row in responses if row.game_id == game_id(4)] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_unreachable_url_returns_no_status_or_body(tmp_path):
    assert http_get((tmp_path / "absent.json").as_uri()) == (None, None)


def test_url_template_requires_game_id_placeholder():
    with pytest.raises(ValueError, match="game_id"):
        Service("https://example.org/games")
