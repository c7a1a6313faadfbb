"""One line per upkeep rule: what it changes and why."""

RULE_DOCS: dict[str, str] = {
    "purge_unverified_users": "Delete unverified accounts untouched for 31 days that have not posted in 31 days (recent presence protects nobody).",
    "reassign_idle_guest_posts": "Give the archive account every post of guests whose last activity is over 91 days old.",
    "purge_idle_guests": "Delete guest accounts whose last activity is over 91 days old.",
    "reassign_dormant_user_posts": "Give the archive account every post of accounts idle for 48 calendar months.",
    "purge_dormant_users": "Delete accounts idle for 48 calendar months.",
    "reassign_channel_creators": "Make the archive account the creator of channels whose creator no longer exists.",
    "purge_lonely_channels": "Delete non-public channels idle for 12 months with fewer than two member rows.",
    "purge_unmanaged_channels": "Delete public channels of the managed team created by anyone but the managing bot.",
    "expire_audits": "Delete audit records older than 31 days.",
    "expire_jobs": "Delete successful job records older than 31 days.",
    "expire_linkmetadata": "Delete link previews older than 31 days.",
    "expire_member_history": "Delete channel-leave history older than 31 days; open memberships stay.",
    "purge_deleted_posts": "Delete posts tombstoned more than 14 days ago.",
    "purge_deleted_drafts": "Delete tombstoned or empty drafts.",
    "purge_deleted_channels": "Delete archived channels.",
    "purge_deleted_emoji": "Delete tombstoned custom emoji.",
    "purge_deleted_reactions": "Delete tombstoned reactions.",
    "purge_deleted_teammembers": "Delete tombstoned team memberships and those with no scheme role at all.",
    "purge_deleted_usergroups": "Delete tombstoned user groups.",
    "purge_deleted_groupmembers": "Delete tombstoned group memberships.",
    "purge_deleted_commands": "Delete tombstoned slash commands.",
    "purge_deleted_outgoing_hooks": "Delete tombstoned outgoing webhooks.",
    "purge_deleted_incoming_hooks": "Delete tombstoned incoming webhooks.",
    "orphan_commands": "Delete slash commands of teams that no longer exist.",
    "orphan_channels": "Delete channels whose team no longer exists (direct and group channels have no team).",
    "orphan_private_channels": "Delete private channels without any member row.",
    "orphan_posts": "Delete posts whose channel or author no longer exists.",
    "orphan_replies": "Delete replies whose root post no longer exists, one level per run.",
    "orphan_threads": "Delete thread records whose root is gone or whose stored reply count is zero.",
    "orphan_threadmemberships": "Delete thread memberships of missing threads, posts or users.",
    "orphan_reactions": "Delete reactions on missing posts or by missing users.",
    "orphan_post_priorities": "Delete priority records of missing posts.",
    "orphan_acknowledgements": "Delete acknowledgements of missing posts or by missing users.",
    "orphan_channelmembers": "Delete memberships of missing channels or users.",
    "orphan_member_history": "Delete membership history of missing channels or users.",
    "orphan_teammembers": "Delete team memberships of missing users.",
    "orphan_groupmembers": "Delete group memberships of missing groups or users.",
    "orphan_status": "Delete presence rows of missing users.",
    "orphan_sidebar_categories": "Delete sidebar categories of missing teams or users.",
    "orphan_sidebar_channels": "Delete sidebar entries of missing channels or categories.",
    "orphan_sessions": "Delete sessions of missing users.",
    "orphan_fileinfo": "Delete file records that no post lists among its attachments (tombstoned posts count).",
    "orphan_preferences": "Delete preferences of missing users.",
    "orphan_pref_direct_channel": "Delete direct-channel preferences naming missing users.",
    "orphan_pref_view_time": "Delete view-time preferences naming missing channels.",
    "orphan_pref_favorite": "Delete favorite-channel preferences naming missing channels.",
    "orphan_pref_flagged": "Delete flagged-post preferences naming missing posts.",
    "expire_system_messages": "Soft-delete join, leave, header and purpose messages, and add-to-channel messages made by the bot.",
    "expire_marked_messages": "Soft-delete unpinned messages whose expiry marker or property has passed its age.",
    "propagate_thread_deletion": "Mark thread records deleted when their root post is tombstoned.",
    "propagate_reply_deletion": "Tombstone the undeleted replies of tombstoned roots, one level deep.",
    "rebuild_thread_stats": "Recompute reply counts and participant lists of threads from their replies.",
    "rebuild_channel_counts": "Recompute channels' message and root-message counters from their posts.",
    "rebuild_channel_last_post": "Lower last-post times of channels that claim a later post than exists.",
    "clamp_member_counters": "Cap members' read counters and last-viewed time at their channel's values.",
    "refresh_public_channels": "Rebuild the public-channel directory from the channels table.",
    "fix_group_channel_prefs": "Delete group-channel preferences naming channels of another type.",
    "fix_promoted_guests": "Turn guest memberships into normal ones for users who are no longer plain guests.",
    "strip_post_prop": "Remove the disable_group_highlight property from post props.",
    "reset_sidebar_sorting": "Reset custom sorting of 'channels' sidebar categories.",
    "clear_sidebar_order": "Drop the manual channel order of 'channels' sidebar categories.",
}
