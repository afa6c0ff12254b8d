-- Fragment: the column "observed" with its nulls filled along the window "series", by "step".
coalesce(
    observed,
    lag(observed IGNORE NULLS) OVER series
        + (lead(observed IGNORE NULLS) OVER series - lag(observed IGNORE NULLS) OVER series)
        * (step - lag(known_step IGNORE NULLS) OVER series)
        / (lead(known_step IGNORE NULLS) OVER series - lag(known_step IGNORE NULLS) OVER series),
    lag(observed IGNORE NULLS) OVER series,
    lead(observed IGNORE NULLS) OVER series)
