-- A run over the baseline and a run over everything.
SELECT * FROM (VALUES
    (1, TIMESTAMPTZ '2024-07-01 00:00:00+00'), (2, TIMESTAMPTZ 'infinity')
) AS runs(run_number, sees_until)
