"""DataFrame-to-DataFrame operators over pages, snapshots and the play history."""
