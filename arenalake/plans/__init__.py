"""Plans that wire operators into marts, analytic queries and daily runs."""
