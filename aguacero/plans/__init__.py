"""Jobs: batch ETL, model builds, publication, merges and replays."""
