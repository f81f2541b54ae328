"""Reference SQL (DuckDB dialect) stating what each cricket report returns, in the plainest form.

These are independent statements of the results, used by the tests to check the Spark plans:
they read the landing tables registered as views under their own names and use the naive
shapes (window minimums, OR joins, correlated lookups) that the Spark plans avoid.
"""

from __future__ import annotations

NULL_TOKEN = "'_dbt_utils_surrogate_key_null_'"

DELIVERY_COLS = ("match_id, inning, batting_team, bowling_team, over, ball, batsman, non_striker, bowler, "
                 "is_super_over, wide_runs, bye_runs, legbye_runs, noball_runs, penalty_runs, batsman_runs, "
                 "extra_runs, total_runs, player_dismissed, dismissal_kind, fielder")
MATCH_COLS = ("id, season, city, date, team1, team2, toss_winner, toss_decision, result, dl_applied, winner, "
              "win_by_runs, win_by_wickets, player_of_match, venue, umpire1, umpire2, umpire3")
PROFILE_COLS = ("id, name, country, full_name, birthdate, birthplace, died, date_of_death, age, major_teams, "
                "batting_style, bowling_style, other, awards")


def md5_key(cols: str) -> str:
    parts = [f"coalesce(CAST({c.strip()} AS VARCHAR), {NULL_TOKEN})" for c in cols.split(",")]
    return "md5(" + " || '-' || ".join(parts) + ")"


def soundex(s: str) -> str:
    """Soundex of an upper-cased text expression, as Spark computes it."""
    return (f"(CASE WHEN NOT regexp_matches({s}, '^[A-Z]') THEN {s} ELSE left({s}, 1) || left(replace(substring("
            f"regexp_replace(translate(left({s}, 1) || regexp_replace(regexp_replace(substring({s}, 2), '[HW]', '', 'g'),"
            f" '[^A-Z]', 'A', 'g'), 'AEIOUYHWBFPVCGJKQSXZDTLMNR', '00000000111122222222334556'),"
            f" '(1)1*|(2)2*|(3)3*|(4)4*|(5)5*|(6)6*', '\\1\\2\\3\\4\\5\\6', 'g'), 2), '0', '') || '000', 3) END)")


def initials(t: str) -> str:
    """Initials key of a text expression."""
    words = f"list_transform(string_split({t}, ' '), lambda w: trim(w, '\"'))"
    firsts = f"array_to_string(list_transform(({words})[1:9], lambda w: left(w, 1)), '')"
    return (f"(CASE WHEN {t} IS NULL THEN NULL ELSE left({firsts}, greatest(length({firsts}) - 1, 0)) || ' ' || "
            f"({words})[-1] END)")


def norm(t: str) -> str:
    return f"upper(trim({t}, ' '))"


def mapped(col: str) -> str:
    return f"coalesce((SELECT a.team_name FROM team_aliases a WHERE a.alias = {col}), {col})"


CTES = {
    "match_info_cdc": f"""match_info_cdc AS (
        SELECT {MATCH_COLS}, elt_update_ts FROM (
          SELECT *, min(elt_update_ts) OVER (PARTITION BY id) AS first_ts FROM match_info) t
        WHERE elt_update_ts = first_ts)""",
    "players_info_cdc": f"""players_info_cdc AS (
        SELECT {PROFILE_COLS}, elt_update_ts FROM (
          SELECT *, min(elt_update_ts) OVER (PARTITION BY id) AS first_ts FROM players_info) t
        WHERE elt_update_ts = first_ts)""",
    "contents": f"contents AS (SELECT DISTINCT {DELIVERY_COLS} FROM deliveries)",
    "innings": """innings AS (
        SELECT match_id, inning, batting_team, sum(total_runs) AS runs, count(dismissal_kind) AS wickets,
               max(over) AS last_over, count(*) AS deliveries
        FROM contents GROUP BY match_id, inning, batting_team)""",
    "legal": """legal AS (
        SELECT match_id, inning, over, count(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) AS balls
        FROM contents GROUP BY match_id, inning, over)""",
    "scorecard": """scorecard AS (
        SELECT t.*, l.balls FROM (
          SELECT d.match_id, m.season, m.venue, m.city, m.date AS match_date, m.winner, d.inning, d.batting_team,
                 sum(d.total_runs) AS runs, count(d.dismissal_kind) AS wicket_gone, max(d.over) AS over
          FROM contents d JOIN match_info_cdc m ON d.match_id = m.id
          GROUP BY d.match_id, m.season, m.venue, m.city, m.date, m.winner, d.inning, d.batting_team) t
        JOIN legal l ON l.match_id = t.match_id AND l.inning = t.inning AND l.over = t.over)""",
    "teams": f"""teams AS (
        SELECT {mapped('team1')} AS team_name FROM match_info_cdc
        UNION SELECT {mapped('team2')} FROM match_info_cdc)""",
    "points": """points AS (
        SELECT season, winner AS team_name, CAST(2 * count(*) AS BIGINT) AS total_points,
               CAST(row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, winner ASC NULLS LAST) AS INTEGER) AS rnk
        FROM match_info_cdc GROUP BY season, winner)""",
    "mentions": f"""role_rows AS (
        SELECT batting_team AS team_name, batsman AS original_name, 'BATSMAN' AS role FROM contents
        UNION ALL SELECT bowling_team, bowler, 'BOWLER' FROM contents
        UNION ALL SELECT bowling_team, fielder, '' FROM contents),
      role_counts AS (
        SELECT team_name, original_name, role, count(*) AS cnt FROM role_rows
        WHERE original_name IS NOT NULL GROUP BY ALL),
      mentions AS (
        SELECT team_name, original_name, trim(replace(original_name, '(sub)', ''), ' ') AS player_name,
               CASE WHEN position(' ' IN trim(replace(original_name, '(sub)', ''), ' ')) > 0
                    THEN regexp_extract(trim(replace(original_name, '(sub)', ''), ' '), '[^ ]*$') ELSE '' END
                 AS player_last_name,
               role, cnt
        FROM (SELECT *, row_number() OVER (PARTITION BY team_name, original_name ORDER BY cnt DESC,
                 CASE role WHEN 'BATSMAN' THEN 1 WHEN 'BOWLER' THEN 2 ELSE 3 END) AS rn FROM role_counts) r
        WHERE rn = 1)""",
    "candidates": f"""candidates AS (
        SELECT DISTINCT id AS person_id, name, full_name, team_item, {initials('full_name')} AS initials_key
        FROM (SELECT id, name, replace(full_name, '-', ' ') AS full_name,
                     trim(translate(piece, ''',[-]', ''), ' ') AS team_item
              FROM players_info_cdc, unnest(string_split(major_teams, ''',')) AS u(piece)) p
        WHERE {norm('team_item')} IN (SELECT {norm('team_name')} FROM teams WHERE team_name IS NOT NULL))""",
    "exact": f"""exact AS (
        SELECT DISTINCT m.team_name, m.original_name, m.player_name, m.role, c.person_id, c.full_name
        FROM mentions m LEFT JOIN candidates c
          ON {norm('c.team_item')} = {norm('m.team_name')}
         AND ({norm('c.name')} = {norm('m.player_name')} OR {norm('c.full_name')} = {norm('m.player_name')}
              OR {norm('c.initials_key')} = {norm('m.player_name')}))""",
    "phonetic": f"""phonetic AS (
        SELECT DISTINCT m.team_name, m.original_name, m.player_name, m.role, c.person_id, c.full_name
        FROM mentions m LEFT JOIN candidates c
          ON {norm('c.team_item')} = {norm('m.team_name')}
         AND ({soundex(norm('c.name'))} = {soundex(norm('m.player_name'))}
              OR {soundex(norm('c.full_name'))} = {soundex(norm('m.player_name'))}
              OR {soundex(norm('c.initials_key'))} = {soundex(norm('m.player_name'))}))""",
    "resolved": """resolved AS (
        SELECT DISTINCT team_name, player_name, role, person_id, full_name FROM exact
        WHERE team_name IS NOT NULL AND person_id IS NOT NULL
        UNION
        SELECT DISTINCT p.team_name, p.player_name, p.role, p.person_id, p.full_name FROM phonetic p
        WHERE p.team_name IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM exact e WHERE e.team_name = p.team_name AND e.player_name = p.player_name
                                  AND e.person_id IS NOT NULL))""",
    "umpires": """umpires AS (
        SELECT umpire1 AS umpire FROM match_info_cdc UNION SELECT umpire2 FROM match_info_cdc
        UNION SELECT umpire3 FROM match_info_cdc)""",
    "umpire_matches": f"""umpire_matches AS (
        SELECT DISTINCT u.umpire, p.id AS person_id, p.full_name
        FROM umpires u LEFT JOIN players_info_cdc p
          ON {norm('u.umpire')} = {norm('p.name')} OR {norm('u.umpire')} = {norm('p.full_name')}
          OR {norm('u.umpire')} = {norm(initials('p.full_name'))})""",
}

CTES["game_player"] = "game_player AS (" + """
        SELECT DISTINCT * FROM (
          SELECT r.person_id, r.team_name, r.player_name, r.full_name,
                 CASE WHEN r.role = '' AND p.id IS NOT NULL THEN
                   CASE WHEN p.batting_style IS NOT NULL THEN 'BATSMAN' WHEN p.bowling_style IS NOT NULL THEN 'BOWLER'
                        ELSE '' END ELSE r.role END AS role
          FROM resolved r LEFT JOIN players_info_cdc p ON r.role = '' AND p.id = r.person_id
          UNION ALL
          SELECT person_id, NULL, umpire, full_name, 'UMPIRE' FROM umpire_matches) g
        WHERE person_id IS NOT NULL""" + ")"

# Dependencies of each shared CTE, so that a statement only includes what it needs.
DEPENDS = {
    "innings": ["contents"], "legal": ["contents"], "scorecard": ["contents", "match_info_cdc", "legal"],
    "teams": ["match_info_cdc"], "points": ["match_info_cdc"], "mentions": ["contents"],
    "candidates": ["players_info_cdc", "teams"], "exact": ["mentions", "candidates"],
    "phonetic": ["mentions", "candidates"], "resolved": ["exact", "phonetic"], "umpires": ["match_info_cdc"],
    "umpire_matches": ["umpires", "players_info_cdc"],
    "game_player": ["resolved", "umpire_matches", "players_info_cdc"],
}


def with_ctes(names: list[str], body: str, overrides: dict[str, str] | None = None) -> str:
    """``WITH`` the named shared statements (and what they depend on), then ``body``.

    ``overrides`` replaces a shared statement's definition, e.g. to state a result over other
    inputs.
    """
    defs = dict(CTES, **(overrides or {}))
    order: list[str] = []

    def visit(n: str) -> None:
        for d in DEPENDS.get(n, []):
            visit(d)
        if n not in order:
            order.append(n)
    for n in names:
        visit(n)
    return "WITH " + ",\n".join(defs[n] for n in order) + "\n" + body


REFERENCE_SQL = {
    "match_info_cdc": with_ctes(["match_info_cdc"], "SELECT * FROM match_info_cdc"),
    "players_info_cdc": with_ctes(["players_info_cdc"], "SELECT * FROM players_info_cdc"),
    "deliveries_cdc": f"SELECT {md5_key(DELIVERY_COLS)} AS row_hash_id, {DELIVERY_COLS}, min(elt_update_ts) AS elt_update_ts "
                      f"FROM deliveries GROUP BY ALL",
    "team": with_ctes(["teams"], "SELECT team_name FROM teams"),
    "points_table_season": with_ctes(["points"], "SELECT * FROM points"),
    "season_top_three": with_ctes(["points"], "SELECT * FROM points WHERE rnk <= 3"),
    "points_table_canonical": with_ctes(["match_info_cdc"], f"""
        SELECT season, team_name, CAST(2 * count(*) AS BIGINT) AS total_points,
               CAST(row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, team_name ASC NULLS LAST) AS INTEGER) AS rnk
        FROM (SELECT season, {mapped('winner')} AS team_name FROM match_info_cdc) t GROUP BY season, team_name"""),
    "scorecard": with_ctes(["scorecard"], "SELECT * FROM scorecard"),
    "legal_balls_per_over": with_ctes(["legal"], "SELECT * FROM legal"),
    "innings_totals": with_ctes(["innings"], "SELECT * FROM innings"),
    "team_head_to_head": with_ctes(["match_info_cdc"], f"""
        SELECT least(t1, t2) AS team_a, greatest(t1, t2) AS team_b, count(*) AS matches,
               count(*) FILTER (WHERE w = least(t1, t2)) AS wins_a, count(*) FILTER (WHERE w = greatest(t1, t2)) AS wins_b,
               count(*) - count(*) FILTER (WHERE w = least(t1, t2)) - count(*) FILTER (WHERE w = greatest(t1, t2)) AS no_winner
        FROM (SELECT {mapped('team1')} AS t1, {mapped('team2')} AS t2, {mapped('winner')} AS w FROM match_info_cdc) m
        WHERE t1 <> t2 GROUP BY 1, 2"""),
    "toss_outcome": with_ctes(["match_info_cdc"], """
        SELECT season, toss_decision, count(*) AS matches, count(*) FILTER (WHERE toss_winner = winner) AS toss_winner_won
        FROM match_info_cdc WHERE winner IS NOT NULL GROUP BY ALL"""),
    "season_team_record": with_ctes(["match_info_cdc"], f"""
        SELECT season, team_name, count(*) AS played, count(*) FILTER (WHERE w = team_name) AS won,
               count(*) - count(*) FILTER (WHERE w = team_name) - count(*) FILTER (WHERE w IS NULL) AS lost,
               count(*) FILTER (WHERE w IS NULL) AS no_result
        FROM (SELECT season, {mapped('team1')} AS team_name, {mapped('winner')} AS w FROM match_info_cdc
              UNION ALL
              SELECT season, {mapped('team2')}, {mapped('winner')} FROM match_info_cdc
              WHERE {mapped('team2')} <> {mapped('team1')}) s
        GROUP BY ALL"""),
    "player_of_match_counts": with_ctes(["match_info_cdc"], """
        SELECT * FROM (
          SELECT season, player_of_match, count(*) AS awards,
                 CAST(row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, player_of_match) AS INTEGER) AS rnk
          FROM match_info_cdc WHERE player_of_match IS NOT NULL GROUP BY season, player_of_match) t WHERE rnk <= 5"""),
    "venue_summary": with_ctes(["scorecard"], """
        SELECT m.venue, m.matches, f.avg_first_innings
        FROM (SELECT venue, count(*) AS matches FROM match_info_cdc GROUP BY venue) m
        LEFT JOIN (SELECT venue, avg(runs)::DOUBLE AS avg_first_innings FROM scorecard WHERE inning = 1 GROUP BY venue) f
          ON f.venue = m.venue"""),
    "innings_vs_result": with_ctes(["scorecard"], """
        SELECT m.id AS match_id, m.result, m.winner, m.win_by_runs, m.win_by_wickets,
               (SELECT sum(runs) FROM scorecard s WHERE s.match_id = m.id AND s.inning = 1)::BIGINT AS first_innings_runs,
               (SELECT sum(runs) FROM scorecard s WHERE s.match_id = m.id AND s.inning = 2)::BIGINT AS second_innings_runs,
               (SELECT sum(wicket_gone) FROM scorecard s WHERE s.match_id = m.id AND s.inning = 2)::BIGINT AS second_innings_wickets
        FROM match_info_cdc m"""),
    "top_innings_per_season": with_ctes(["scorecard"], """
        SELECT season, rnk, match_id, inning, batting_team, runs FROM (
          SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY runs DESC, match_id, inning, batting_team,
                 venue NULLS LAST, city NULLS LAST, match_date NULLS LAST, winner NULLS LAST) AS INTEGER) AS rnk
          FROM scorecard) t WHERE rnk <= 10"""),
    "innings_progression": with_ctes(["contents"], """
        SELECT match_id, inning, over, over_runs,
               sum(over_runs) OVER (PARTITION BY match_id, inning ORDER BY over)::BIGINT AS cum_runs,
               sum(w) OVER (PARTITION BY match_id, inning ORDER BY over)::BIGINT AS cum_wickets
        FROM (SELECT match_id, inning, over, sum(total_runs)::BIGINT AS over_runs, count(dismissal_kind) AS w
              FROM contents GROUP BY ALL) o"""),
    "batting_by_name": with_ctes(["contents"], """
        SELECT b.batting_team, b.batsman, sum(b.batsman_runs)::BIGINT AS runs,
               count(*) FILTER (WHERE b.wide_runs = 0) AS balls_faced,
               count(*) FILTER (WHERE b.batsman_runs = 4) AS fours, count(*) FILTER (WHERE b.batsman_runs = 6) AS sixes,
               (SELECT count(*) FROM contents o WHERE o.batting_team IS NOT DISTINCT FROM b.batting_team
                  AND o.player_dismissed = b.batsman) AS outs
        FROM contents b WHERE b.batsman IS NOT NULL GROUP BY b.batting_team, b.batsman"""),
    "bowling_by_name": with_ctes(["contents"], """
        SELECT bowling_team, bowler, count(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) AS legal_balls,
               sum(batsman_runs + wide_runs + noball_runs)::BIGINT AS runs_conceded,
               count(*) FILTER (WHERE dismissal_kind IS NOT NULL AND dismissal_kind NOT IN
                 ('', 'run out', 'retired hurt', 'obstructing the field')) AS wickets
        FROM contents WHERE bowler IS NOT NULL GROUP BY ALL"""),
    "fielding_by_name": with_ctes(["contents"], """
        SELECT bowling_team, trim(replace(fielder, '(sub)', ''), ' ') AS fielder_name, dismissal_kind,
               count(*) AS dismissals, count(*) FILTER (WHERE contains(fielder, '(sub)')) AS as_substitute
        FROM contents WHERE fielder IS NOT NULL AND dismissal_kind IS NOT NULL GROUP BY ALL"""),
    "extras_by_team": with_ctes(["contents"], """
        SELECT bowling_team, sum(wide_runs)::BIGINT AS wides, sum(noball_runs)::BIGINT AS noballs,
               sum(bye_runs)::BIGINT AS byes, sum(legbye_runs)::BIGINT AS legbyes,
               sum(penalty_runs)::BIGINT AS penalties, sum(extra_runs)::BIGINT AS extras
        FROM contents GROUP BY ALL"""),
    "dismissal_breakdown": with_ctes(["contents"], """
        SELECT s.season, c.dismissal_kind, count(*) AS dismissals
        FROM contents c JOIN (SELECT DISTINCT id, season FROM match_info WHERE id IS NOT NULL) s ON s.id = c.match_id
        WHERE c.dismissal_kind IS NOT NULL GROUP BY ALL"""),
    "super_over_results": with_ctes(["contents"], """
        SELECT match_id, inning, batting_team, sum(total_runs)::BIGINT AS runs,
               count(*) FILTER (WHERE dismissal_kind IS NOT NULL AND dismissal_kind <> '') AS wickets, count(*) AS deliveries
        FROM contents WHERE is_super_over = 1 GROUP BY ALL"""),
    "partnership_runs": with_ctes(["contents"], """
        SELECT match_id, inning, batting_team, least(batsman, non_striker) AS batter_a,
               greatest(batsman, non_striker) AS batter_b, sum(total_runs)::BIGINT AS runs,
               count(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) AS legal_balls
        FROM contents WHERE batsman IS NOT NULL AND non_striker IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""),
    "bowler_spells": with_ctes(["contents"], """
        , overs AS (
          SELECT match_id, inning, bowling_team, bowler, over, sum(batsman_runs + wide_runs + noball_runs) AS runs,
                 count(*) FILTER (WHERE dismissal_kind IS NOT NULL AND dismissal_kind NOT IN
                   ('', 'run out', 'retired hurt', 'obstructing the field')) AS wickets
          FROM contents WHERE bowler IS NOT NULL GROUP BY ALL),
        marked AS (
          SELECT *, CASE WHEN lag(over) OVER w IS NULL OR over - lag(over) OVER w > 2 THEN 1 ELSE 0 END AS s
          FROM overs WINDOW w AS (PARTITION BY match_id, inning, bowling_team, bowler ORDER BY over)),
        numbered AS (
          SELECT *, sum(s) OVER (PARTITION BY match_id, inning, bowling_team, bowler ORDER BY over) AS spell
          FROM marked)
        SELECT match_id, inning, bowling_team, bowler, CAST(spell AS INTEGER) AS spell, min(over) AS first_over,
               max(over) AS last_over, count(*) AS overs, sum(runs)::BIGINT AS runs, sum(wickets)::BIGINT AS wickets
        FROM numbered GROUP BY match_id, inning, bowling_team, bowler, spell"""),
    "orphan_deliveries": """
        SELECT match_id, count(*) AS rows, min(elt_update_ts) AS first_landed, max(elt_update_ts) AS last_landed
        FROM deliveries WHERE match_id NOT IN (SELECT id FROM match_info WHERE id IS NOT NULL) GROUP BY match_id""",
    "corrected_deliveries": f"""
        SELECT match_id, inning, is_super_over, over, ball, count(DISTINCT {md5_key(DELIVERY_COLS)}) AS versions,
               min(elt_update_ts) AS first_landed, max(elt_update_ts) AS last_landed
        FROM deliveries GROUP BY ALL HAVING count(DISTINCT {md5_key(DELIVERY_COLS)}) >= 2""",
    "repeated_match_ids": f"""
        SELECT id, count(*) AS rows, count(DISTINCT {md5_key(MATCH_COLS)}) AS versions,
               min(elt_update_ts) AS first_landed, max(elt_update_ts) AS last_landed
        FROM match_info WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2""",
    "match_change_classes": """
        WITH t AS (SELECT DISTINCT id FROM match_info WHERE elt_update_ts < TIMESTAMPTZ '2018-01-01 00:00:00+00'),
             s AS (SELECT DISTINCT id FROM match_info WHERE elt_update_ts >= TIMESTAMPTZ '2018-01-01 00:00:00+00')
        SELECT id, 'INSERT' AS change FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.id IS NOT DISTINCT FROM s.id)
        UNION ALL SELECT id, 'DELETE' FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.id IS NOT DISTINCT FROM t.id)
        UNION ALL SELECT id, 'NO_CHANGE' FROM s WHERE EXISTS (SELECT 1 FROM t WHERE t.id IS NOT DISTINCT FROM s.id)""",
    "players_upsert_latest": f"""
        SELECT {PROFILE_COLS}, elt_update_ts AS src_ts FROM (
          SELECT *, max(elt_update_ts) OVER (PARTITION BY id) AS last_ts FROM players_info) t
        WHERE elt_update_ts = last_ts""",
    "person_row_hash": with_ctes(["players_info_cdc"], f"""
        SELECT id, {md5_key('id')} AS row_hash_id, {md5_key(PROFILE_COLS)} AS content_hash FROM players_info_cdc"""),
    "person_name_keys": with_ctes(["players_info_cdc"], f"""
        SELECT id AS person_id, {norm('name')} AS name_key, {norm("replace(full_name, '-', ' ')")} AS full_key,
               {initials("replace(full_name, '-', ' ')")} AS initials_key, {initials('full_name')} AS umpire_initials_key,
               {soundex(norm('name'))} AS name_code, {soundex(norm("replace(full_name, '-', ' ')"))} AS full_code,
               {soundex(norm(initials("replace(full_name, '-', ' ')")))} AS initials_code
        FROM players_info_cdc"""),
    "player_team_candidates": with_ctes(["candidates"], "SELECT * FROM candidates"),
    "mention_roles": with_ctes(["mentions"], "SELECT * FROM mentions"),
    "exact_name_matches": with_ctes(["exact"], "SELECT * FROM exact"),
    "phonetic_name_matches": with_ctes(["phonetic"], "SELECT * FROM phonetic"),
    "resolved_mentions": with_ctes(["resolved"], "SELECT * FROM resolved"),
    "distinct_umpires": with_ctes(["umpires"], "SELECT * FROM umpires"),
    "umpire_matches": with_ctes(["umpire_matches"], "SELECT * FROM umpire_matches"),
    "umpire_workload": with_ctes(["umpire_matches"], """
        SELECT person_id, count(*) AS matches FROM (
          SELECT DISTINCT m.rid, u.person_id FROM (SELECT row_number() OVER () AS rid, * FROM match_info_cdc) m
          JOIN umpire_matches u ON u.umpire IN (m.umpire1, m.umpire2, m.umpire3) AND u.person_id IS NOT NULL) x
        GROUP BY person_id"""),
    "game_player": with_ctes(["game_player"], "SELECT * FROM game_player"),
    "unresolved_mentions": with_ctes(["resolved"], """
        SELECT m.* FROM mentions m WHERE m.team_name IS NULL OR NOT EXISTS (
          SELECT 1 FROM resolved r WHERE r.team_name = m.team_name AND r.player_name = m.player_name
                                     AND r.person_id IS NOT NULL)"""),
    "ambiguous_mentions": with_ctes(["resolved"], """
        SELECT team_name, player_name, count(DISTINCT person_id) AS persons,
               list_sort(list(DISTINCT person_id)) AS person_ids
        FROM resolved WHERE person_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT person_id) >= 2"""),
    "team_name_variants": """
        WITH texts AS (
          SELECT DISTINCT text, src FROM (
            SELECT batting_team AS text, 1 AS src FROM deliveries UNION ALL SELECT bowling_team, 1 FROM deliveries
            UNION ALL SELECT team1, 2 FROM match_info UNION ALL SELECT team2, 2 FROM match_info
            UNION ALL SELECT toss_winner, 2 FROM match_info UNION ALL SELECT winner, 2 FROM match_info
            UNION ALL SELECT trim(translate(piece, ''',[-]', ''), ' '), 3
              FROM players_info, unnest(string_split(major_teams, ''',')) AS u(piece)) x
          WHERE text IS NOT NULL),
        per_text AS (SELECT text, count(*) AS tables FROM texts GROUP BY text)
        SELECT upper(trim(text, ' ')) AS team_key, list_sort(list(text)) AS spellings,
               count(*) FILTER (WHERE tables > 1) AS sources
        FROM per_text GROUP BY 1 HAVING count(*) >= 2""",
}


# Dimensions whose ``elt_update_ts`` is the time of the writing run: every other column, stated
# in SQL (the run time itself is checked separately).
DIMENSION_SQL_WITHOUT_RUN_TIME = {
    "game": with_ctes(["match_info_cdc"], f"""
        SELECT id AS match_id, season, venue AS match_stadium, city AS match_city, date AS match_date,
               {mapped('team1')} AS team1, {mapped('team2')} AS team2, {mapped('toss_winner')} AS toss_winner,
               toss_decision, result AS match_result, dl_applied, {mapped('winner')} AS match_winner, win_by_runs,
               win_by_wickets, player_of_match, umpire1, umpire2, umpire3, elt_update_ts AS src_ts
        FROM match_info_cdc"""),
    "person": with_ctes(["players_info_cdc"], """
        SELECT id AS person_id, name AS person_name, country, full_name, birthdate, birthplace, died, date_of_death,
               age, major_teams, batting_style, bowling_style, other, awards, elt_update_ts AS src_ts
        FROM players_info_cdc"""),
}


def table_counts(overrides: dict[str, str] | None = None, extra: list[tuple[str, str]] | None = None) -> str:
    """(table_name, row_count) of the capture and modelled tables, as one statement."""
    parts = list(extra or []) + [
        ("match_info_cdc", "SELECT count(*) FROM match_info_cdc"),
        ("players_info_cdc", "SELECT count(*) FROM players_info_cdc"),
        ("deliveries_cdc", "SELECT count(*) FROM contents"),
        ("team", "SELECT count(*) FROM teams"),
        ("game", "SELECT count(*) FROM match_info_cdc"),
        ("person", "SELECT count(*) FROM players_info_cdc"),
        ("points_table_season", "SELECT count(*) FROM points"),
        ("season_top_three", "SELECT count(*) FROM points WHERE rnk <= 3"),
        ("scorecard", "SELECT count(*) FROM scorecard"),
        ("game_player", "SELECT count(*) FROM game_player"),
    ]
    body = " UNION ALL ".join(f"SELECT '{n}' AS table_name, CAST(({q}) AS BIGINT) AS row_count" for n, q in parts)
    names = ["match_info_cdc", "players_info_cdc", "contents", "teams", "points", "scorecard", "game_player"]
    return with_ctes(names, body, overrides)


REFERENCE_SQL["game_player_appended"] = (
    f"SELECT * FROM ({REFERENCE_SQL['game_player']}) UNION ALL SELECT * FROM ({REFERENCE_SQL['game_player']})")
REFERENCE_SQL["build_all_models"] = table_counts()


# Results over current balls: the last landed version of each position.
CURRENT = f"""current_balls AS (
    SELECT * EXCLUDE (nth) FROM (
      SELECT *, row_number() OVER (PARTITION BY match_id, inning, is_super_over, over, ball ORDER BY elt_update_ts DESC, row_hash_id) AS nth
      FROM ({REFERENCE_SQL['deliveries_cdc']})) WHERE nth = 1)"""

REFERENCE_SQL["current_deliveries"] = f"WITH {CURRENT} SELECT * FROM current_balls"

REFERENCE_SQL["person_history"] = f"""
    WITH per_load AS (
      SELECT {PROFILE_COLS}, elt_update_ts AS ts, md5(CAST(({PROFILE_COLS}) AS VARCHAR)) AS content FROM players_info WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, elt_update_ts ORDER BY row_index DESC, {md5_key(PROFILE_COLS)}) = 1),
    starts AS (SELECT * FROM per_load QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY ts))
    SELECT {PROFILE_COLS}, ts, (SELECT min(later.ts) FROM starts later WHERE later.id = starts.id AND later.ts > starts.ts) FROM starts"""


def ledger(table: str, columns: str) -> str:
    """Ledger rows of a table whose ids are captured from their first load."""
    return f"""
    SELECT '{table}', ts, count(*), count(*) FILTER (WHERE ts = first), count(*) FILTER (WHERE ts > first AND NOT known),
           count(*) FILTER (WHERE ts > first AND known) FROM (
      SELECT elt_update_ts AS ts, first, bool_or(elt_update_ts = first) OVER (PARTITION BY {columns}) AS known
      FROM (SELECT *, min(elt_update_ts) OVER (PARTITION BY id) AS first FROM {table})) GROUP BY ts"""


REFERENCE_SQL["load_ledger"] = f"""
    SELECT 'deliveries', elt_update_ts, count(*), any_value(coalesce(n, 0)), 0, count(*) - any_value(coalesce(n, 0)) FROM deliveries
    LEFT JOIN (SELECT elt_update_ts, count(*) AS n FROM ({REFERENCE_SQL['deliveries_cdc']}) GROUP BY 1) USING (elt_update_ts) GROUP BY elt_update_ts
    UNION ALL {ledger('match_info', MATCH_COLS)} UNION ALL {ledger('players_info', PROFILE_COLS)}"""

REFERENCE_SQL["league_table"] = with_ctes(["match_info_cdc"], f"""
    , {CURRENT}, sides AS (
      SELECT id, season, result, upper(trim(winner)) AS winner, unnest([upper(trim(team1)), upper(trim(team2))]) AS team FROM (
        SELECT DISTINCT id, season, team1, team2, result, winner FROM match_info_cdc
        WHERE id IS NOT NULL AND upper(trim(team1)) <> upper(trim(team2)))),
    innings AS (
      SELECT match_id, upper(trim(batting_team)) AS batting, sum(total_runs) AS runs,
             greatest(count(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0),
                      CASE WHEN count(*) FILTER (WHERE dismissal_kind NOT IN ('', 'retired hurt')) >= 10 THEN 120 ELSE 0 END) AS legal
      FROM current_balls WHERE is_super_over = 0 GROUP BY match_id, inning, batting),
    rates AS (
      SELECT season, team, 6.0 * sum(runs) FILTER (WHERE batting = team) / nullif(sum(legal) FILTER (WHERE batting = team), 0)
             - 6.0 * sum(runs) FILTER (WHERE batting <> team) / nullif(sum(legal) FILTER (WHERE batting <> team), 0) AS rate
      FROM sides JOIN innings ON match_id = id WHERE result <> 'no result' GROUP BY season, team)
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY points DESC, rate DESC NULLS LAST, team) FROM (
      SELECT season, team, count(*), count(*) FILTER (WHERE winner = team), count(*) FILTER (WHERE winner IS NULL),
             2 * count(*) FILTER (WHERE winner = team) + count(*) FILTER (WHERE winner IS NULL) AS points, any_value(rate) AS rate
      FROM sides LEFT JOIN rates USING (season, team) GROUP BY season, team)""")


def key_tests(table: str, column: str, rows: str) -> str:
    return f"""SELECT 'not_null', '{table}', '{column}', count(*) FILTER (WHERE {column} IS NULL) FROM {rows} UNION ALL
    SELECT 'unique', '{table}', '{column}', (SELECT count(*) FROM (SELECT {column} FROM {rows} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"""


def relationship_test(table: str, column: str, key: str, rows: str, parent_rows: str) -> str:
    return f"SELECT 'relationship', '{table}', '{column}', count(*) FROM {rows} WHERE {column} NOT IN (SELECT {key} FROM {parent_rows} WHERE {key} IS NOT NULL)"

REFERENCE_SQL["batter_against_bowler"] = with_ctes(["resolved"], f"""
    , {CURRENT}, people AS (SELECT team_name, player_name, any_value(person_id) AS id FROM resolved GROUP BY ALL HAVING count(DISTINCT person_id) = 1)
    SELECT a.id, b.id, count(*) FILTER (WHERE wide_runs = 0), sum(batsman_runs),
           count(*) FILTER (WHERE dismissal_kind NOT IN ('', 'run out', 'retired hurt', 'obstructing the field'))
    FROM current_balls LEFT JOIN people a ON a.team_name = batting_team AND a.player_name = trim(replace(batsman, '(sub)', ''), ' ')
    LEFT JOIN people b ON b.team_name = bowling_team AND b.player_name = trim(replace(bowler, '(sub)', ''), ' ') GROUP BY 1, 2""")

REFERENCE_SQL["restated_standings"] = with_ctes(["points"], f"""
    , documents AS (
      SELECT season, winner FROM (SELECT * FROM match_info WHERE id IS NOT NULL QUALIFY elt_update_ts = max(elt_update_ts) OVER (PARTITION BY id))
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY {", ".join(c + " NULLS LAST" for c in MATCH_COLS.split(", "))}) = 1
      UNION ALL SELECT season, winner FROM match_info_cdc WHERE id IS NULL),
    restated AS (SELECT season, winner AS team_name, 2 * count(*) AS total_points,
                        row_number() OVER (PARTITION BY season ORDER BY count(*) DESC, winner NULLS LAST) AS rnk FROM documents GROUP BY season, winner)
    SELECT coalesce(p.season, r.season), coalesce(p.team_name, r.team_name), coalesce(p.total_points, 0), coalesce(r.total_points, 0), p.rnk, r.rnk
    FROM points p FULL JOIN restated r ON p.season IS NOT DISTINCT FROM r.season AND p.team_name IS NOT DISTINCT FROM r.team_name""")
