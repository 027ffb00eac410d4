-- The error curves when tuning rows enter no fit.
-- uses: splits_of_fit as frozen_on, tuned_curves
SELECT * FROM tuned_curves
