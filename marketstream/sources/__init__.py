"""Sources and sinks: typed table readers, topic envelopes, record codecs and
the writers that land, upsert and append job outputs."""
