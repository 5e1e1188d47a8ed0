"""The loan book and its change data capture (CDC) feed."""
