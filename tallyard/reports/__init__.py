"""Read-only settlement reports: statements, audits and size estimates."""
