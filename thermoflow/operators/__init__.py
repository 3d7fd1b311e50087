"""Table operators: windows, sessions, frames, alerts, lateness, changelogs, ordering, edits."""
