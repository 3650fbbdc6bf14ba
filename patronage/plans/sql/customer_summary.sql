-- with: summaries
SELECT * EXCLUDE (version, as_of) FROM summaries
