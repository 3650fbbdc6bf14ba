-- with: binned_values = chances_by_population
-- with: equal_width_bins
SELECT * EXCLUDE (bin_count) FROM equal_width_bins
