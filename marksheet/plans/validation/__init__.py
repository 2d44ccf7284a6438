"""The ten validation reports used as acceptance checks for a load."""
