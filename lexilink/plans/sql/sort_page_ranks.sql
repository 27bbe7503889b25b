-- Saved rows by descending rank.
-- Reference result in DuckDB SQL over the tables registered as views.
SELECT row_number() OVER (ORDER BY rank DESC, title) AS position, title, rank FROM rank_state
