"""Multi-stage plans: ordered replay of the command log and its independent parts."""
