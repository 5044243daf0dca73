"""Synthetic edge-case tables with frequent nulls, ties, duplicates and malformed text.

The data is skewed: a third of the plays belong to one period of one game. One game ID also occurs
in two seasons.
"""

from datetime import date, timedelta
from random import Random

from lateclock.sources import inputs
from tests.builders import NAN, TIP_OFF, add_rows, document, game_id, listed, response

SEASONS = (2009, 2010, 2015, 2018, 2021, 2022, 2025, 2026)
GAMES = [(SEASONS[number % len(SEASONS)], game_id(number)) for number in range(16)]
GAMES.append((2022, GAMES[2][1]))
HOT_GAME = GAMES[3]

EDGE_SECONDS = (
    None,
    NAN,
    -0.1,
    0.0,
    2.99,
    3.0,
    27.99,
    28.0,
    38.0,
    38.1,
    60.0,
    60.9,
    61.0,
    700.0,
)
DISTANCES = (
    None,
    NAN,
    0.0,
    2.0,
    4.0,
    5.0,
    6.0,
    10.0,
    22.5,
    23.0,
    26.0,
    35.0,
    35.1,
    70.0,
)
NO_NUMBERS = (None, "", " ", "NaN", "-", "n/a", "24 ft", "Infinity", "12d", "0x1p3")
BAD_CLOCKS = (
    None,
    "",
    "PT0H4M9S",
    "PT3.1.0S",
    "PT02M",
    "PT-0.40S",
    "0:31",
    "pt00m30.00s",
)
SHOTS = ("Made Shot", "Missed Shot")
ACTIONS = (*SHOTS * 5, "Rebound", "Free Throw", "Turnover", "made shot", None)
SIDES = (*"hv" * 6, "H", " v", "", None)


def _random_game_and_period(rng: Random) -> tuple[int, str, int | None]:
    if rng.random() < 1 / 3:
        return *HOT_GAME, 4
    return *rng.choice(GAMES), rng.choice((None, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 6))


def _maybe_edge_case(rng: Random, default: object, *edge_cases: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_numeric_text(rng: Random, value: int | None) -> str | None:
    formatted = rng.choice(("{}", "{}", "{}.0", "{}.5", " {} ")).format(value)
    return _maybe_edge_case(rng, formatted, *NO_NUMBERS)


def landed_plays() -> list[dict]:
    rng, rows = Random(1), []
    for _ in range(1800):
        season, game, period = _random_game_and_period(rng)
        seconds = rng.choice((rng.choice(EDGE_SECONDS), rng.randrange(620) / 10))
        rows.append(
            {
                "game_id": game,
                "season": season,
                "period": period,
                "action_number": _maybe_edge_case(rng, rng.randrange(40), None),
                "team_id": _maybe_edge_case(
                    rng, rng.choice((1, 1, 1, 2, 3, 99)), None, 0
                ),
                "person_id": _maybe_edge_case(rng, rng.randrange(1, 25), None, 0),
                "is_field_goal": _maybe_edge_case(rng, 1, 0, 2),
                "action_type": rng.choice(ACTIONS),
                "location": rng.choice(SIDES),
                "description": rng.choice((None, "", 'Żuk "hook"\nshot')),
                "shot_distance": rng.choice(DISTANCES),
                "seconds_remaining": seconds,
                "score_home": rng.choice((None, NAN, 4.0)),
                "score_home_ff": _maybe_edge_case(
                    rng, float(rng.randrange(12)), None, NAN, 7.5
                ),
                "score_away_ff": _maybe_edge_case(
                    rng, float(rng.randrange(12)), None, NAN, 900.0
                ),
            }
        )
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def _random_raw_play(rng: Random, period: int | None) -> dict:
    seconds = rng.randrange(500) / 10
    clocks = (f"PT00M{seconds:05.2f}S", f"PT07M{seconds:05.2f}S", f" PT{seconds}S est")
    return {
        "actionNumber": _random_numeric_text(rng, rng.randrange(30)),
        "period": _random_numeric_text(rng, period),
        "clock": _maybe_edge_case(rng, rng.choice(clocks), *BAD_CLOCKS),
        "teamId": rng.choice((None, 0, 1, 2)),
        "personId": rng.choice((None, 0, 7)),
        "isFieldGoal": _random_numeric_text(rng, rng.choice((0, 1, 1, 1))),
        "actionType": rng.choice(ACTIONS),
        "scoreHome": rng.choice(("", _random_numeric_text(rng, rng.randrange(20)))),
        "scoreAway": rng.choice(("", _random_numeric_text(rng, rng.randrange(20)))),
        "location": rng.choice(SIDES),
        "description": rng.choice((None, "", ' Żuk "hook"\nshot ')),
        "shotDistance": _random_numeric_text(rng, rng.randrange(50)),
    }


def play_feed() -> list[dict]:
    rng, rows = Random(2), []
    for _ in range(1200):
        season, game, period = _random_game_and_period(rng)
        logged_at = TIP_OFF + timedelta(minutes=rng.randrange(240))
        rows.append(
            {
                "game_id": game,
                "season": season,
                "actionid": rng.randrange(200 if (season, game) == HOT_GAME else 30),
                "logged_at": _maybe_edge_case(
                    rng, logged_at, None, logged_at + timedelta.resolution
                ),
                **{
                    key.lower(): value
                    for key, value in _random_raw_play(rng, period).items()
                },
            }
        )
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    # Remap most game IDs so they are new; the first few already exist in the landed plays.
    game_id_map = {
        game: game_id(100 + number) for number, (_, game) in enumerate(GAMES[3:16])
    }
    return [
        row
        | {
            "feed_row": 3 * index,
            "game_id": game_id_map.get(row["game_id"], row["game_id"]),
        }
        for index, row in enumerate(rows)
    ]


def game_listing() -> list[dict]:
    rng, rows = Random(3), []
    games = sorted({*GAMES, *((row["season"], row["game_id"]) for row in play_feed())})
    for season, game in games[:-4] * 5:
        id_variants = (game, game.lstrip("0"), f"00{game}", f" {game} ")
        fields = {
            "game_date": date(season, 5, rng.randrange(1, 4)),
            "team_id": rng.choice((1, 2, 3)),
            "opponent_id": rng.choice((1, 2, 3, 4)),
            "location": rng.choice(SIDES),
            "pts": rng.randrange(12),
            "plus_minus": rng.randrange(-12, 8),
        }
        row = listed(
            _maybe_edge_case(rng, rng.choice(id_variants), None, "", "TBD"), season
        )
        row["season_type"] = _maybe_edge_case(rng, "Playoffs", "playoffs", "PlayIn")
        row["season_label"] = _maybe_edge_case(
            rng, row["season_label"], "2014-16", "soon"
        )
        rows.append(
            row
            | {
                name: _maybe_edge_case(rng, value, None)
                for name, value in fields.items()
            }
        )
    return rows + rows[:20]


def feed_responses() -> list[dict]:
    rng, rows = Random(4), []
    for response_id in range(70):
        season, game, _ = _random_game_and_period(rng)
        n_plays = 150 if (season, game) == HOT_GAME else rng.randrange(1, 20)
        valid_body = document(
            *(_random_raw_play(rng, rng.randrange(1, 3)) for _ in range(n_plays))
        )
        sparse_body = document(
            {"actionNumber": 2, "period": 1.0, "scoreHome": 3, "extra": [{}]}, {}
        )
        invalid_bodies = (
            None,
            "",
            "<html>busy</html>",
            '{"error": 1}',
            valid_body[:-9],
            valid_body + "x",
            "[]",
        )
        body = rng.choice(
            (
                valid_body,
                valid_body,
                sparse_body,
                document(),
                *rng.sample(invalid_bodies, 3),
            )
        )
        status = rng.choice((200, 200, 200, 503, None))
        attempt = rng.randrange(1, 7)
        request_fields = {"season": season, "game_id": game, "attempt": attempt}
        rows.append(response(response_id, body, http_status=status, **request_fields))
    rng.shuffle(rows)
    return rows


def clock_settings() -> list[dict]:
    variants = [
        (28, 38, 3, 35.0, True),
        (28, 38, 3, 35.0, False),
        (20, 30, 25, 10.0, True),
        (10, 12, 40, 22.5, False),
        (38, 28, 0, 0.0, True),
        (-1, 900, 3, 35.0, False),
    ]
    columns = inputs.CLOCK_SETTINGS.schema.names
    return [
        dict(zip(columns, (i, *values), strict=True))
        for i, values in enumerate(variants)
    ]


def write_edge_case_tables(data_dir: str) -> None:
    players = [
        {"person_id": i, "player_name": (None, "Ann Émil")[i % 2]} for i in range(15)
    ]
    add_rows(data_dir, inputs.LANDED_PLAYS, landed_plays())
    add_rows(data_dir, inputs.PLAY_FEED, play_feed())
    add_rows(data_dir, inputs.GAME_LISTING, game_listing())
    add_rows(data_dir, inputs.FEED_RESPONSES, feed_responses())
    add_rows(data_dir, inputs.CLOCK_SETTINGS, clock_settings())
    add_rows(
        data_dir,
        inputs.TEAMS,
        [{"team_id": i, "team_name": f"Team {i}"} for i in (1, 2, 3)],
    )
    add_rows(data_dir, inputs.PLAYERS, players)
