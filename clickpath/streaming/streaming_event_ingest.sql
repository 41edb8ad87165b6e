{{event_ingest}}
