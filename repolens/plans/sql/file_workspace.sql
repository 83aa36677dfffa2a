SELECT path, workspace FROM changes
