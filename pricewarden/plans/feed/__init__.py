"""Jobs on the raw price messages, which can be heavily skewed by a fund with intraday quotes."""
