"""Player analytics: sessions, teams, retention and predictions."""
