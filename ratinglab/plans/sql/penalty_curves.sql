-- The error curves when finished stages are refitted on train.
-- uses: splits_of_train as frozen_on, tuned_curves
SELECT * FROM tuned_curves
