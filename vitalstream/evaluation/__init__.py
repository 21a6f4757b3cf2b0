"""Jobs that evaluate stored models against diagnoses and live data."""
