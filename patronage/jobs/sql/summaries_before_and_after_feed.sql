-- The customer summary to date, in the versions 'old' without the feed and 'new' with it.
-- with: lines_as_of = lines_before_and_after_feed
-- with: summaries
SELECT * FROM summaries
